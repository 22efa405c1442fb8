"""The current churn risk of every customer, kept up to date from the request stream.

A late request takes its place in the order of request times, so all requests of a
customer count, not only the last. They are kept by hour: a request changes the state of
its hour only, and a summary of each hour is enough to find the customer's last request
and since when it has been at risk. State lives in RocksDB, not in an executor's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition.operators import encoding
from attrition.streaming.requests import read_request_stream, score_valid_requests, write_batch

HOUR = 3_600_000_000
#: Times are microseconds since 1970.
RISK_SCHEMA = ("customer_id string, requests long, last_requested_at long, probability double, "
               "predicted long, at_risk_since long")
#: ``since``: the first request of the run at risk that ends the hour, if one does;
#: ``whole``: no request of the hour breaks that run.
HOUR_SCHEMA = ("customer_id string, hour long, requests long, last struct<time: long, request_id: long, "
               "predicted: long, probability: double>, since long, whole boolean")


def summarise_hours(hours: DataFrame) -> DataFrame:
    """The rows of ``HOUR_SCHEMA`` for (customer_id, hour, found), where ``found`` is the set of requests."""
    place = lambda request: F.struct(request["time"], request["request_id"])
    healthy = F.array_max(F.transform(F.filter("found", lambda r: r["predicted"] == 0), place))
    run = F.filter("found", lambda r: F.col("healthy").isNull() | (place(r) > F.col("healthy")))
    return hours.withColumn("healthy", healthy).select(
        "customer_id", "hour", F.size("found").cast("long").alias("requests"), F.array_max("found").alias("last"),
        F.array_min(F.transform(run, lambda r: r["time"])).alias("since"), F.col("healthy").isNull().alias("whole"))


def join_hours(hours: DataFrame) -> DataFrame:
    """One row of ``RISK_SCHEMA`` for each customer, from the summaries of all their hours."""
    broken = F.max(F.when(~F.col("whole"), F.col("hour"))).over(Window.partitionBy("customer_id"))
    rows = hours.withColumn("broken", broken).groupBy("customer_id").agg(
        F.sum("requests").alias("requests"), F.max("last").alias("last"),
        F.min(F.when(F.col("broken").isNull() | (F.col("hour") >= F.col("broken")), F.col("since"))).alias("since"))
    return rows.select("customer_id", "requests", F.col("last.time").alias("last_requested_at"), "last.probability",
                       "last.predicted", F.when(F.col("last.predicted") == 1, F.col("since")).alias("at_risk_since"))


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows that the micro-batches wrote for the same ``keys``, those of the latest."""
    columns = [name for name in rows.columns if name not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("row")).select(*keys, "row.*")


def start_customer_risk(spark: SparkSession, source: str, terms: Sequence[encoding.Term], out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``out_dir``, read by :func:`current_risk`.

    Each micro-batch writes the hours it touched and then the new rows of their customers. A
    batch that runs again after a stop replaces its own rows, and requests already in the state
    are not counted again. Requests without a customer and invalid ones are left out.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    requests = read_request_stream(spark, source, max_files_per_trigger).where("customer_id is not null")
    scored = score_valid_requests(requests, terms).withColumn("time", F.unix_micros("requested_at"))
    hours = scored.groupBy("customer_id", F.floor(F.col("time") / HOUR).alias("hour")).agg(
        F.collect_set(F.struct("time", "request_id", "predicted", "probability")).alias("found"))

    def update(batch: DataFrame, number: int) -> None:
        write_batch(summarise_hours(batch), f"{out_dir}/hours", number)
        known = batch.sparkSession.read.schema(HOUR_SCHEMA + ", batch long").parquet(f"{out_dir}/hours").where(F.col("batch") <= number)
        touched = known.where(F.col("batch") == number).select("customer_id").distinct()
        write_batch(join_hours(_latest(known.join(touched, "customer_id", "left_semi"), ["customer_id", "hour"])),
                    f"{out_dir}/customers", number)

    writer = hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest row of every customer."""
    rows = spark.read.schema(RISK_SCHEMA + ", batch long").parquet(f"{out_dir}/customers")
    return _latest(rows, ["customer_id"]).withColumns({c: F.timestamp_micros(c) for c in ("last_requested_at", "at_risk_since")})
