"""Personal-data patterns, salted tokens and display masking, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CPF: 11 ASCII digits, bare or written ddd.ddd.ddd-dd, with no digit directly before or after.
CPF_PATTERN = r"(?<![0-9])(?:[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11})(?![0-9])"
# PPS: 7 digits then one or two upper-case letters A to W, with no letter or digit before or after.
PPS_PATTERN = r"(?<![A-Za-z0-9])[0-9]{7}[A-W]{1,2}(?![A-Za-z0-9])"
# E-mail: local part of letters, digits or . _ % + -, then @, then dot-separated labels of
# letters, digits or hyphens ending in a label of two or more letters.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"

CPF_MARK, PPS_MARK, EMAIL_MARK = "[CPF]", "[PPS]", "[EMAIL]"


def pii_counts(text: Column) -> dict[str, Column]:
    """Non-overlapping matches of each pattern in the original text; 0 for NULL."""
    return {
        "cpf_count": F.coalesce(F.regexp_count(text, F.lit(CPF_PATTERN)), F.lit(0)).cast("int"),
        "pps_count": F.coalesce(F.regexp_count(text, F.lit(PPS_PATTERN)), F.lit(0)).cast("int"),
        "email_count": F.coalesce(F.regexp_count(text, F.lit(EMAIL_PATTERN)), F.lit(0)).cast("int"),
    }


def redact(text: Column) -> Column:
    """Replace e-mails, then CPF numbers, then PPS numbers by markers; NULL stays NULL."""
    out = F.regexp_replace(text, EMAIL_PATTERN, EMAIL_MARK)
    out = F.regexp_replace(out, CPF_PATTERN, CPF_MARK)
    return F.regexp_replace(out, PPS_PATTERN, PPS_MARK)


def token(value: Column, salt: str) -> Column:
    """Lowercase hex SHA-256 of salt followed by the value; NULL for NULL or empty text."""
    return F.when(value.isNotNull() & (value != F.lit("")),
                  F.sha2(F.concat(F.lit(salt), value), 256))


def mask_keep_last(value: Column, keep: int = 4, mask_char: str = "*") -> Column:
    """Every character but the last `keep` becomes `mask_char`; short values and NULL are unchanged."""
    n = F.length(value)
    return F.when(n > keep, F.concat(F.repeat(F.lit(mask_char), n - keep),
                                     F.substring(value, -keep, keep))).otherwise(value)
