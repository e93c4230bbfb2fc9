"""Customer-profile (KYC) refinement: parse, validate, tokenise, score and route every message.

All steps are JVM-side expressions over Spark's VARIANT type, one narrow projection per message, so a
batch or a stream of any size flows through without a shuffle.

Validation follows the message rules in their fixed order; the first failure wins:

1. bytes are not UTF-8; or the document is a top-level number, boolean or null; or a non-object
   element is met in step 5 or 7                                  -> 'Processing error: ...'
2. the text is not exactly one JSON value (trailing text fails)   -> 'Invalid JSON: ...'
3. a key is absent, in the order customerId, identifiers, residency, onboardingDate (a JSON null is
   present)                                                       -> 'Missing required field: <key>'
4. identifiers is not an array                                    -> 'Identifiers must be a list'
5. the first identifier whose type is not exactly CPF, PPS or PASSPORT
                                                                  -> 'Invalid identifier type: <type>'
6. residency is not a non-empty array                             -> 'At least one residency record required'
7. the first residency whose country is not exactly IE or BR      -> 'Invalid country: <country>'

A message that passes but has a null customerId cannot be stored as a profile and becomes a dead
letter too ('Null customerId'). Repeated keys resolve to the last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.columns import ratio_half_up
from remitlake.functions.pii import redact

REQUIRED_FIELDS = ["customerId", "identifiers", "residency", "onboardingDate"]
VALID_ID_TYPES = ["CPF", "PPS", "PASSPORT"]
VALID_COUNTRIES = ["IE", "BR"]
DEFAULT_STATUS = "PENDING"
DEFAULT_LEVEL = "BASIC"
SOURCE_SYSTEM = "mobile-app-api"
PIPELINE_VERSION = "1.0.0"

ERROR_CODES = {
    "processing_error", "invalid_json", "missing_field", "identifiers_not_list",
    "invalid_identifier_type", "residency_required", "invalid_country", "null_customer_id",
}

REFINED_COLUMNS = ["customer_id", "identifiers", "residency", "onboarding_date", "kyc_status",
                   "verification_level", "ingestion_timestamp", "dq_completeness_score",
                   "source_system", "pipeline_version"]
DEAD_LETTER_COLUMNS = ["error", "error_code", "raw_data", "timestamp"]


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def _text(v: Column) -> Column:
    """A JSON value as the text Python would print for it (strings bare, null as None)."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit("None"))
            .when(kind == "STRING", _get(v, "$", "string"))
            .when(kind == "BOOLEAN", F.when(_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
            .otherwise(F.to_json(v)))


def _value_text(v: Column) -> Column:
    """Text of a scalar for storage: strings bare, other values as JSON text, null as NULL."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).when(
        F.schema_of_variant(v) == "STRING", _get(v, "$", "string")).otherwise(F.to_json(v))


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: null, "", 0, false, [] and {} are empty."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
            .when(kind == "STRING", _get(v, "$", "string") != "")
            .when(kind == "BOOLEAN", _get(v, "$", "boolean"))
            .when(kind.startswith("ARRAY"), F.size(_get(v, "$", "array<variant>")) > 0)
            .when(kind.startswith("OBJECT"), F.to_json(v) != "{}")
            .otherwise(F.coalesce(_get(v, "$", "double") != 0, F.lit(True))))


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add `_text` (UTF-8 text or NULL) and `_doc` (the JSON document, or NULL when not exactly one
    JSON value). The document is re-parsed inside a two-element array whose second element is the
    text's own hash; the array only parses back with that hash when nothing trails the value."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.try_validate_utf8(F.col(payload).cast("string"))
    digest = F.md5(F.col("_text"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(',"'), digest, F.lit('"]')))
    whole = F.coalesce(_get(wrapped, "$[1]", "string") == digest, F.lit(False))
    return (df.withColumn("_text", text)
            .withColumn("_doc", F.when(whole, F.try_parse_json(F.col("_text")))))


def _first_bad(arr: Column, field: str, allowed: list[str]) -> tuple[Column, Column]:
    """(exists, element) for the first element that is not an object with an allowed `field`."""
    def bad(x):
        value = _get(x, f"$.{field}", "variant")
        ok = (_is_object(x) & (F.schema_of_variant(value) == "STRING")
              & _get(x, f"$.{field}", "string").isin(*allowed))
        return ~F.coalesce(ok, F.lit(False))
    failing = F.filter(arr, bad)
    return F.size(failing) > 0, F.get(failing, 0)


def validate(df: DataFrame) -> DataFrame:
    """Add `error` and `error_code` (both NULL for a valid message) to a parsed frame."""
    doc, text = F.col("_doc"), F.col("_text")
    top = F.schema_of_variant(doc)
    is_obj, is_arr, is_str = top.startswith("OBJECT"), top.startswith("ARRAY"), top == "STRING"
    top_str = _get(doc, "$", "string")

    def present(key: str) -> Column:
        in_obj = _get(doc, f"$.{key}", "variant").isNotNull()
        in_str = F.coalesce(top_str.contains(key), F.lit(False))
        return F.when(is_obj, in_obj).when(is_str, in_str).otherwise(F.lit(False))

    missing = F.lit(None).cast("string")
    for key in reversed(REQUIRED_FIELDS):
        missing = F.when(~present(key), F.lit(key)).otherwise(missing)

    ids_v = _get(doc, "$.identifiers", "variant")
    ids = _get(doc, "$.identifiers", "array<variant>")
    id_bad, id_el = _first_bad(ids, "type", VALID_ID_TYPES)
    res_v = _get(doc, "$.residency", "variant")
    res = _get(doc, "$.residency", "array<variant>")
    res_bad, res_el = _first_bad(res, "country", VALID_COUNTRIES)

    def kind_name(v: Column) -> Column:
        k = F.schema_of_variant(v)
        return (F.when(v.isNull() | F.is_variant_null(v), F.lit("NoneType")).when(k == "STRING", F.lit("str"))
                .when(k == "BOOLEAN", F.lit("bool")).when(k.startswith("ARRAY"), F.lit("list"))
                .when(k.isin("DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.lit("float"))
                .otherwise(F.lit("int")))

    def no_get(v: Column) -> Column:
        return F.concat(F.lit("Processing error: '"), kind_name(v), F.lit("' object has no attribute 'get'"))

    rules = [
        (text.isNull(), F.lit("Processing error: payload is not valid UTF-8"), "processing_error"),
        (doc.isNull(), F.lit("Invalid JSON: payload is not exactly one JSON value"), "invalid_json"),
        (~(is_obj | is_arr | is_str),
         F.concat(F.lit("Processing error: argument of type '"), kind_name(doc), F.lit("' is not iterable")),
         "processing_error"),
        (missing.isNotNull(), F.concat(F.lit("Missing required field: "), missing), "missing_field"),
        (~is_obj, no_get(doc), "processing_error"),
        (~_is_array(ids_v), F.lit("Identifiers must be a list"), "identifiers_not_list"),
        (id_bad & ~_is_object(id_el), no_get(id_el), "processing_error"),
        (id_bad, F.concat(F.lit("Invalid identifier type: "), _text(_get(id_el, "$.type", "variant"))),
         "invalid_identifier_type"),
        (~_is_array(res_v) | (F.coalesce(F.size(res), F.lit(0)) == 0),
         F.lit("At least one residency record required"), "residency_required"),
        (res_bad & ~_is_object(res_el), no_get(res_el), "processing_error"),
        (res_bad, F.concat(F.lit("Invalid country: "), _text(_get(res_el, "$.country", "variant"))),
         "invalid_country"),
    ]
    error, code = F.lit(None).cast("string"), F.lit(None).cast("string")
    for cond, msg, c in reversed(rules):
        error = F.when(cond, msg).otherwise(error)
        code = F.when(cond, F.lit(c)).otherwise(code)
    return df.withColumn("error", error).withColumn("error_code", code)


def route(df: DataFrame) -> DataFrame:
    """Validate, then send passing messages with a null customerId to the dead letters as well."""
    checked = validate(df)
    null_id = F.col("error").isNull() & _value_text(_get(F.col("_doc"), "$.customerId", "variant")).isNull()
    return (checked.withColumn("_null_id", null_id)
            .withColumn("error", F.when(F.col("_null_id"), F.lit("Null customerId")).otherwise(F.col("error")))
            .withColumn("error_code", F.when(F.col("_null_id"), F.lit("null_customer_id"))
                        .otherwise(F.col("error_code")))
            .drop("_null_id"))


STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def _numbers_quoted(text: Column) -> Column:
    """A JSON text in which every number is a string of the same characters.

    Control characters, which JSON texts can't hold, first enclose what stands outside strings.
    """
    marked = F.regexp_replace(text, STRING_OR_NUMBER, "$1\u0001$2\u0002")
    return F.translate(F.replace(marked, F.lit("\u0001\u0002"), F.lit("")), "\u0001\u0002", '""')


def _tokens(salt: str, with_type: bool = False) -> Column:
    """Salted SHA-256 of each identifier's value in a parsed message; numbers count as written, like 1234.50."""
    # A parsed number doesn't keep its text, so messages with numeric values are read once more.
    quoted = F.when(F.col("_text").rlike(r'"value"\s*:\s*-?[0-9]'), F.try_parse_json(_numbers_quoted(F.col("_text"))))
    as_written = _get(quoted, "$.identifiers", "array<variant>")

    def token(x: Column, i: Column) -> Column:
        value = _get(x, "$.value", "variant")
        number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        text = F.when(number, _get(F.get(as_written, i), "$.value", "string")).otherwise(_value_text(value))
        hashed = F.when(_truthy(value), F.sha2(F.concat(F.lit(salt), text), 256))
        return F.struct(_value_text(_get(x, "$.type", "variant")).alias("type"), hashed.alias("value_token")) if with_type else hashed

    return F.transform(_get(F.col("_doc"), "$.identifiers", "array<variant>"), token)


def refined_columns(salt: str, denominator: int = 7) -> list[Column]:
    """The refined-profile projection of a parsed, valid message."""
    doc = F.col("_doc")

    def defaulted(key: str, default: str) -> Column:
        v = _get(doc, f"$.{key}", "variant")
        return F.when(v.isNull(), F.lit(default)).otherwise(_value_text(v))

    residency = F.transform(_get(doc, "$.residency", "array<variant>"), lambda x: F.struct(
        _value_text(_get(x, "$.country", "variant")).alias("country"),
        _value_text(_get(x, "$.startDate", "variant")).alias("startDate")))
    status_v = _get(doc, "$.status", "variant")
    level_v = _get(doc, "$.verificationLevel", "variant")
    populated = [
        _truthy(_get(doc, "$.customerId", "variant")),
        _truthy(_get(doc, "$.identifiers", "variant")),
        _truthy(_get(doc, "$.residency", "variant")),
        _truthy(_get(doc, "$.onboardingDate", "variant")),
        F.when(status_v.isNull(), F.lit(True)).otherwise(_truthy(status_v)),
        F.when(level_v.isNull(), F.lit(True)).otherwise(_truthy(level_v)),
    ]
    count = sum(F.coalesce(p, F.lit(False)).cast("int") for p in populated)
    return [
        _value_text(_get(doc, "$.customerId", "variant")).alias("customer_id"),
        _tokens(salt, with_type=True).alias("identifiers"),
        residency.alias("residency"),
        _value_text(_get(doc, "$.onboardingDate", "variant")).alias("onboarding_date"),
        defaulted("status", DEFAULT_STATUS).alias("kyc_status"),
        defaulted("verificationLevel", DEFAULT_LEVEL).alias("verification_level"),
        F.current_timestamp().alias("ingestion_timestamp"),
        ratio_half_up(count, F.lit(denominator), 3).alias("dq_completeness_score"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
    ]


def routed(messages: DataFrame) -> DataFrame:
    """Parse and route: every message with `error`/`error_code` (NULL when it becomes a profile)."""
    return route(parse_payload(messages))


def refine(routed_df: DataFrame, salt: str, keep: tuple[str, ...] = (), denominator: int = 7) -> DataFrame:
    """Refined profiles of the routed messages that passed."""
    if not salt:
        raise ValueError("a salt is required")
    return routed_df.where(F.col("error").isNull()).select(*keep, *refined_columns(salt, denominator))


def dead_letters(routed_df: DataFrame, redact_pii: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per rejected message; raw text is NULL for processing errors."""
    raw = F.when(F.col("error_code") != "processing_error", F.col("_text"))
    if redact_pii:
        raw = redact(raw)
    return routed_df.where(F.col("error").isNotNull()).select(
        *keep, "error", "error_code", raw.alias("raw_data"), F.current_timestamp().alias("timestamp"))


def customer_id_of(payload: Column) -> Column:
    """customerId of a UTF-8 JSON object payload (strict parse, last repeated key wins), else NULL."""
    text = F.try_validate_utf8(payload.cast("string"))
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    doc = F.when(F.coalesce(_get(wrapped, "$[1]", "string") == digest, F.lit(False)), F.try_parse_json(text))
    cid = _get(doc, "$.customerId", "variant")
    return F.when(_is_object(doc) & (F.schema_of_variant(cid) == "STRING"), _get(cid, "$", "string"))


def stated_customer_id(payload: Column) -> Column:
    """Upper-cased customerId of a parsed message; of broken JSON, the quoted text after the first such key."""
    broken = F.regexp_extract(payload.cast("string"), r'"customerId"\s*:\s*"([^"]*)"', 1)
    stated = F.when(F.col("_doc").isNull(), F.nullif(broken, F.lit(""))).otherwise(
        _value_text(_get(F.col("_doc"), "$.customerId", "variant")))
    return F.upper(F.trim(stated))


def identifier_tokens(salt: str) -> Column:
    """Salted tokens of all identifiers of a parsed message, as refined profiles hold them."""
    return _tokens(salt)


def split_outputs(routed_df: DataFrame, salt: str, redact_pii: bool = False) -> DataFrame:
    """Both outputs from one projection: `output` is 'profile' or 'dead_letter', and exactly one of
    the `profile` and `dead_letter` structs is set per message. Writing this frame partitioned by
    `output` stores both tables from a single parse of each message."""
    ok = F.col("error").isNull()
    raw = F.when(F.col("error_code") != "processing_error", F.col("_text"))
    if redact_pii:
        raw = redact(raw)
    dead = F.struct(F.col("error"), F.col("error_code"), raw.alias("raw_data"),
                    F.current_timestamp().alias("timestamp"))
    return routed_df.select(
        F.when(ok, F.lit("profile")).otherwise(F.lit("dead_letter")).alias("output"),
        F.when(ok, F.struct(*refined_columns(salt))).alias("profile"),
        F.when(~ok, dead).alias("dead_letter"))
