"""Quality rules with cross-document line frequency, in DataFrame functions alone.

Lines that many documents of one host share are boilerplate. They are counted over the
whole corpus and taken out; a document that loses most of its words that way is rejected,
and so is one that fails the rules on its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.frames import set_aside, stored
from attrition.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: A line in more different documents of a host than this is boilerplate.
LINE_LIMIT = 100
#: A document is depleted when less than this share of its words is left.
LEAST_LEFT = 0.5
#: Boilerplate lines whose places in the texts may be broadcast (some tens of MB).
BROADCAST_PLACES = 4_000_000


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(found: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_repeat_words``: words in windows that occur twice or more in ``words``.

    Windows are compared by 64-bit hashes. Only texts in which one repeats get sorted.
    """
    starts = F.when(F.size("words") >= window, F.sequence(F.lit(1), F.size("words") - (window - 1)))
    found = found.withColumn("__windows", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, window))))
    ordered = F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.array_sort(
        F.transform("__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    found = found.withColumn("__ordered", ordered).drop("__windows")

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x["hash"] == F.get("__ordered", other)["hash"], F.lit(False))

    marked = F.transform("__ordered", lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["at"]))
    found = found.withColumn("__starts", F.array_sort(F.filter(marked, lambda at: at.isNotNull())))
    covered = F.aggregate(
        "__starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, at: F.struct((s["n"] + at + window - F.greatest(at, s["end"])).alias("n"), (at + window).alias("end")),
        lambda s: s["n"].cast("long"))
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("__ordered", "__starts")


def text_rules(docs: DataFrame) -> DataFrame:
    """Add the counts of one text's own words, symbols and repeats, and ``base_failed``.

    A null text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(without(line, SPACES)) > 0)
    found = docs.withColumns({"words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "__lines": lines})
    found = found.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(without(text, SPACES)).cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    }).drop("__lines")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return repeated_words(found).drop("words").withColumn("base_failed", failed)


def boilerplate_lines(docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """``__text`` and ``__common`` (positions from 0) of the texts with lines above ``limit``.

    ``docs`` has ``__text`` (a hash of host and text), ``host`` and ``text``. Lines are
    compared in lower case and with single spaces. Copies of a text on a host are one
    document: a page that was crawled often does not make its own lines boilerplate.
    """
    line = F.trim(F.regexp_replace(F.lower("line"), r"[\x20\x09-\x0D]+", " "))
    rows = (docs.select("__text", "host", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
            .select("__text", "at", "host", line.alias("line")).where("line != ''")
            .select("__text", "at", F.xxhash64("host", "line").alias("key")))
    rows = stored(rows.distinct(), "lines")
    common = stored(rows.select("key", "__text").distinct().groupBy("key").count()
                    .where(F.col("count") > limit).select("key"), "common-lines")
    return rows.join(common, "key").groupBy("__text").agg(F.collect_list("at").alias("__common"))


def apply_quality_rules(docs: DataFrame, host: str = "source", limit: int = LINE_LIMIT,
                        least_left: float = LEAST_LEFT) -> DataFrame:
    """Take boilerplate lines out of ``text`` and judge every row of ``docs``.

    Adds the counts of the text as it was, ``base_failed``, ``boilerplate_words`` (words taken
    out) and ``kept``. Columns of ``docs`` with these names are replaced. Rows without a host
    form one host.
    """
    docs, put_back = set_aside(docs, "text", host)
    keyed = docs.withColumn("__text", F.xxhash64(F.col(host), "text"))
    common = boilerplate_lines(keyed.select("__text", F.col(host).alias("host"), "text"), limit)
    common = stored(common, "boilerplate")
    if (common.agg(F.sum(F.size("__common"))).first()[0] or 0) <= BROADCAST_PLACES:
        # Texts need not move then. Beyond that, each moves once.
        common = F.broadcast(common)
    found = text_rules(keyed).drop("boilerplate_words").join(common, "__text", "left")
    found = found.withColumn("__lines", F.when(F.col("__common").isNotNull(), F.split("text", "\n", -1)))
    places = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__common")
    left = F.array_join(F.transform(places, lambda at: F.get("__lines", at)), "\n")
    found = found.withColumn("text", F.when(F.col("__common").isNull(), F.col("text")).otherwise(left))
    n_left = F.when(F.col("__common").isNull(), F.col("n_words")).otherwise(F.regexp_count("text", F.lit(WORD)))
    found = found.withColumn("boilerplate_words", F.col("n_words") - n_left)
    kept = ~F.col("base_failed") & (F.col("n_words") - F.col("boilerplate_words") >= least_left * F.col("n_words"))
    return put_back(found.withColumn("kept", kept).drop("__text", "__common", "__lines"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, with the counts and the verdict; its source is the host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_words", "text")
