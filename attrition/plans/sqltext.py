"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

from __future__ import annotations

from attrition.functions.missing import sql_any_missing
from attrition.schema import KEY, RAW_SCHEMA, SILVER_COLUMNS

_RAW_NON_KEY = ", ".join(f'"{f.name}"' for f in RAW_SCHEMA if f.name != KEY)
_SILVER_NON_KEY = ", ".join(f'"{c}"' for c in SILVER_COLUMNS if c != KEY)
_SILVER_ALL = ", ".join(f'"{c}"' for c in SILVER_COLUMNS)
_RAW_ALL = ", ".join(f'"{f.name}"' for f in RAW_SCHEMA)

# complete: raw rows without a missing value; clean: copies merged, all 32
# columns and copies; silver: the 21 silver columns with copies merged.
CLEAN_CTES = f"""
complete AS (SELECT * FROM churn_raw WHERE NOT ({sql_any_missing(RAW_SCHEMA)})),
clean AS (
  SELECT {_RAW_ALL}, copies FROM (
    SELECT min(customer_id) AS customer_id, count(*) AS copies, {_RAW_NON_KEY}
    FROM complete GROUP BY {_RAW_NON_KEY})
),
silver AS (
  SELECT {_SILVER_ALL} FROM (
    SELECT min(customer_id) AS customer_id, {_SILVER_NON_KEY}
    FROM complete GROUP BY {_SILVER_NON_KEY})
)
"""


def with_clean(select: str) -> str:
    """``select`` preceded by the complete, clean and silver CTEs."""
    return "WITH " + CLEAN_CTES + select


def q6(expr: str) -> str:
    """Round to 6 decimals half up, the same way in both engines."""
    return f"floor(({expr}) * 1e6 + 0.5) / 1e6"
