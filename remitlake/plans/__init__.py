"""Named jobs: each reads the tables it needs from a base folder and runs the operators.

Every job takes `(spark, base_dir, **parameters)` and returns a DataFrame. Where a result can be
stated in plain SQL, the SQL sits beside the jobs as `<name>.sql`, written for DuckDB over the same
tables registered as views under their table names; the test suite compares the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def check_sql(name: str) -> str | None:
    """The plain-SQL statement of a job's result, or None when the job has none."""
    path = os.path.join(_HERE, "sql", f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def check_sql_names() -> list[str]:
    folder = os.path.join(_HERE, "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
