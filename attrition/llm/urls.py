"""Allow and block pages by their URL.

Rules decide the hosts and paths they name. All other URLs are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small table
of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import add_columns, set_aside
from attrition.llm.linear import Grams, Sparse, fit_logistic
from attrition.sources.tables import read_table

#: Rows of the labelled table that are used for the fit.
FIT_ROWS = 20_000
HOST_GRAMS = Grams(sizes=(3, 4, 5), bits=16)
PATH_GRAMS = Grams(sizes=(2, 3, 4), bits=16)
_SIZE = 1 << 16


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the start of a path; subdomains of the host are included."""

    pattern: str
    block: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.pattern.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit("." + name)) & F.startswith(path, F.lit("/" + start))


RULES = (Rule("com/", False), Rule("example.com/en/", True), Rule("www.example.com/en/", False),
         Rule("net/es/", True), Rule("net/fr/", True))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``blocked``."""
    host, path = split_url(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rule, blocked = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.pattern)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, blocked = F.when(fits, r.pattern).otherwise(rule), F.when(fits, r.block).otherwise(blocked)
    return pages.withColumns({"rule": rule, "blocked": blocked})


@dataclass(frozen=True)
class UrlModel:
    host: np.ndarray
    path: np.ndarray
    bias: float

    def margin(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        return HOST_GRAMS.means(_ends(hosts), self.host) + PATH_GRAMS.means(paths, self.path) + self.bias


def _ends(hosts: pa.Array) -> pa.Array:
    """Hosts between marks, so that n-grams tell their ends from their middles."""
    return pc.binary_join_element_wise("^", pc.fill_null(hosts, ""), "$", "")


def fit_urls(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> UrlModel:
    """Fit on ``labelled`` (host, path, blocked), of which ``fit_rows`` are drawn by hash.

    Both classes weigh the same. Without labels of both kinds, all URLs get one verdict:
    the only one known, or allow.
    """
    sample = (labelled.where("blocked is not null").select("host", "path", "blocked")
              .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(fit_rows).toArrow())
    hosts, paths = (sample[c].combine_chunks() if sample.num_rows else pa.array([], pa.string())
                    for c in ("host", "path"))
    y = sample["blocked"].to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        return UrlModel(np.zeros(_SIZE, np.float32), np.zeros(_SIZE, np.float32), 1.0 if y.any() else -1.0)
    x = Sparse([(np.concatenate([a, b + _SIZE]), np.concatenate([v, w]))
                for (a, v), (b, w) in zip(HOST_GRAMS.rows(_ends(hosts)), PATH_GRAMS.rows(paths))])
    weights, bias = fit_logistic(x, y, 2 * _SIZE, weight=np.where(y > 0, 1 / y.sum(), 1 / (len(y) - y.sum())),
                                 steps=200)
    return UrlModel(weights[:_SIZE], weights[_SIZE:], bias)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    Rules come first; ``model`` decides the rest. Columns of ``pages`` with these names
    are replaced.
    """
    pages, put_back = set_aside(pages, "url")
    shared = pages.sparkSession.sparkContext.broadcast(model)
    scored = add_columns(apply_rules(pages, rules), [("margin", T.DoubleType())],
                         lambda b: [pa.array(shared.value.margin(b.column("host"), b.column("path")))])
    blocked = F.coalesce("blocked", F.col("margin") > 0)
    return put_back(scored.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).drop("blocked", "margin"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page; the URLs that rules decide are the labelled table."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    model = fit_urls(apply_rules(pages, RULES))
    return judge_urls(pages, RULES, model).select("page_id", "host", "path", "rule", "verdict")
