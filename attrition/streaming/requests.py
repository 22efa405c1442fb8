"""Scoring requests as a stream: drop repeated deliveries, quarantine invalid
profiles, complete and score the rest with the linear model.

Repeated deliveries are identical rows. An id that was seen is kept in the
checkpoint's state, so repeats are dropped however late they come, and no
request is ever dropped because it is late.

Outputs are written per micro-batch into folders named by batch id with
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it; together with the checkpoint this gives each output row once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import encoding, profiles
from attrition.schema import REQUEST_SCHEMA

SCORED_COLUMNS = ("request_id", "requested_at", "customer_id", "probability", "predicted")


def read_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        file_filter: str | None = None) -> DataFrame:
    """The request files in folder ``path`` as a stream, with the declared
    schema; ``file_filter`` is a file-name glob such as 'score_requests*'."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def score_valid_requests(requests: DataFrame, terms: Sequence[encoding.Term],
                         keep: Sequence[str] = SCORED_COLUMNS[:3]) -> DataFrame:
    """Valid requests, unset fields defaulted, scored with ``terms``."""
    valid = requests.where(profiles.is_valid_profile())
    done = profiles.complete_profiles(valid)
    return encoding.score_linear(done, terms, list(keep))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def start_request_scoring(spark: SparkSession, source: str, terms: Sequence[encoding.Term],
                          out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, file_filter: str | None = None):
    """Start the scoring stream; returns the StreamingQuery.

    ``out_dir/scored`` receives scored requests and ``out_dir/quarantine``
    each broken rule of an invalid request, one folder per micro-batch. The ids
    seen stay in the checkpoint's state, so a repeat is dropped however late it
    comes and a late first delivery never is.
    """
    stream = read_request_stream(spark, source, max_files_per_trigger, file_filter)
    unique = stream.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(profiles.broken_rule_rows(batch, "request_id"),
                         f"{out_dir}/quarantine", batch_id)
            scored = score_valid_requests(batch, terms).select(*SCORED_COLUMNS)
            write_batch(scored, f"{out_dir}/scored", batch_id)
        finally:
            batch.unpersist()

    writer = unique.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all micro-batch folders under ``folder``."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.schema(schema).parquet(folder).select(*names)


SCORED_SCHEMA = ("request_id bigint, requested_at timestamp, customer_id string, "
                 "probability double, predicted bigint")
QUARANTINE_SCHEMA = "request_id bigint, field string, value string, rule string"


def start_hourly_risk_counts(spark: SparkSession, source: str, terms: Sequence[encoding.Term],
                             out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True, file_filter: str | None = None):
    """Start the stream that keeps per-hour request and at-risk counts.

    Counts are a streaming aggregation by the UTC hour of ``requested_at``
    with state in the checkpoint; each micro-batch rewrites the small table of
    hours (complete mode), so a restart neither loses nor double counts.
    Hours are never closed by a watermark: a late request still updates its
    own hour.
    """
    stream = read_request_stream(spark, source, max_files_per_trigger, file_filter)
    unique = stream.dropDuplicates(["request_id"])
    scored = score_valid_requests(unique, terms, keep=["request_id", "requested_at"])
    hourly = scored.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3600) * 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("predicted").cast("bigint").alias("at_risk"),
        F.avg("probability").alias("mean_probability"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/hourly")

    writer = hourly.writeStream.outputMode("complete").foreachBatch(handle) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


HOURLY_SCHEMA = "hour_start timestamp, requests bigint, at_risk bigint, mean_probability double"
