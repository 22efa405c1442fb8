"""From raw documents to a training mix, in five stages.

Each stage works on what the one before it kept, as a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import chunks, contamination, mixing, neighbours, toxicity
from attrition.llm.frames import stored
from attrition.sources.tables import read_table


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` of the text as it is now."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.3."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels, "toxic"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.3").select(*docs.columns)


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neighbours.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that other documents keep; emptied documents go."""
    left = chunks.remove_repeats(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _recounted(left, docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without benchmark passages; documents that were mostly such passages go."""
    left = contamination.remove_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return _recounted(left, docs.columns)


def mix_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the mix, shard by shard in training order."""
    return mixing.write_order(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("mixing", mix_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mix."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
