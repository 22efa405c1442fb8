"""Display text: readable feature names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes the encoders put before a feature name.
FEATURE_PREFIXES = ("cat__", "num__", "num_log__")


def display_name(term: str) -> Column:
    """'num_log__total_revenue' -> 'Total Revenue'.

    One leading encoder prefix is removed, underscores become spaces, then each
    letter that starts the text or follows a non-letter is upper-cased and
    every other letter lower-cased (so '3m' becomes '3M', unlike ``initcap``).
    A letter is a character whose upper and lower case differ.
    """
    prefixes = "|".join(FEATURE_PREFIXES)
    stripped = f"replace(regexp_replace(`{term}`, '^({prefixes})', ''), '_', ' ')"
    return F.expr(
        f"array_join(transform(split({stripped}, ''), (c, i) -> "
        f"CASE WHEN i = 0 OR upper(element_at(split({stripped}, ''), i)) = "
        f"lower(element_at(split({stripped}, ''), i)) THEN upper(c) ELSE lower(c) END), '')")
