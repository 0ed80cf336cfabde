"""Streaming bronze ingest, silver labelling and indicator maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabworks.functions import file_period, period_label
from cabworks.operators import clean, reports
from cabworks.operators.conform import conform_schema, to_bronze_rows
from cabworks.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from cabworks.session import settings
from cabworks.sources.lake import OPEN_FILES

#: Provider columns of a delivered file, as landed, plus the file name.
RAW_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

#: Files read in one batch, by size. Each batch has fixed costs, so many small files go together.
BATCH_BYTES = 2**30

#: Counts per vendor and month, or per open hour, are few. Each batch saves every partition of
#: them, so a few partitions do, however much is read.
SMALL_STATE = {"spark.sql.shuffle.partitions": "4"}

HOURLY_SCHEMA = "pickup_hour timestamp_ntz, pickup_year_month string, valid_trips bigint"


def read_landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                        schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows of files as they land; ``source_file`` comes from the folder name.

    A batch takes ``BATCH_BYTES`` of files, or else ``files_per_batch`` files of any size.
    """
    most = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*most).parquet(landing)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, until_done: bool):
    return writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")


def run_stream(writer, until_done: bool = True, *path: str) -> StreamingQuery:
    """Start a stream that reads all there is and ends, or else goes on reading."""
    return _run(_trigger(writer, until_done).start(*path), until_done)


def ingest_bronze_stream(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                         until_done: bool = True) -> StreamingQuery:
    """Append every landed row to bronze, conformed and stamped, partitioned by period.

    Rows are not filtered. The Parquet sink commits each batch in its log, so
    a restart from ``checkpoint`` neither loses nor repeats rows.
    """
    rows = to_bronze_rows(read_landing_stream(spark, landing)).select(*BRONZE_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("source_year_month"))
    with settings(spark, OPEN_FILES):
        return run_stream(writer, until_done, bronze_path)


def label_silver_stream(spark: SparkSession, landing: str, lookup: DataFrame, silver_path: str,
                        checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Clean and label rows as they land and append them to silver by period.

    Each row is kept only for its own file's month, so the final content
    equals a batch backfill of every landed file, whatever the arrival order.
    """
    conformed = (conform_schema(read_landing_stream(spark, landing), keep=("source_file",))
                 .withColumn("source_year_month", file_period("source_file")))
    silver = clean.clean_conformed(conformed, lookup).select(*SILVER_COLUMNS)
    writer = (silver.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("pickup_year_month"))
    with settings(spark, OPEN_FILES):
        return run_stream(writer, until_done, silver_path)


def maintain_indicators_stream(spark: SparkSession, landing: str, lookup: DataFrame,
                               changes_path: str, checkpoint: str,
                               until_done: bool = True) -> StreamingQuery:
    """Keep the monthly vendor indicators current as trips land.

    The aggregation state holds one row per vendor and month (a small, fixed
    key space), so no watermark is needed and a late row still counts for its
    month. Each batch writes the rows it changed to ``changes_path`` under its
    batch id; a replayed batch overwrites its own folder, so the log stays
    exactly-once. ``current_indicators`` reads the latest row per key.
    """
    conformed = (conform_schema(read_landing_stream(spark, landing), keep=("source_file",))
                 .withColumn("source_year_month", file_period("source_file")))
    indicators = reports.monthly_indicators(clean.clean_conformed(conformed, lookup))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{changes_path.rstrip('/')}/batch={batch_id}"))

    writer = (indicators.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    with settings(spark, SMALL_STATE):
        return run_stream(writer, until_done)


def current_indicators(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest value of every vendor-month in the change log."""
    log = spark.read.parquet(changes_path)
    values = ["total_trips", "total_valid_revenue", "avg_ticket", "avg_distance"]
    latest = log.groupBy(F.col("vendor_id"), F.col("year_month")).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select("vendor_id", "year_month", *[F.col(f"_v.{c}").alias(c) for c in values])


def hourly_valid_counts_stream(spark: SparkSession, landing: str, lookup: DataFrame,
                               out_path: str, checkpoint: str, delay: str = "6 hours",
                               until_done: bool = True) -> StreamingQuery:
    """Valid trips per pickup hour, with a watermark on the pickup time.

    Rows whose pickup is older than the watermark (the latest pickup seen
    minus ``delay``) are dropped, which bounds the state; an hour's count is
    written once the watermark passes the hour's end. ``hourly_valid_counts`` adds the
    hours that are still open.
    """
    conformed = (conform_schema(read_landing_stream(spark, landing), keep=("source_file",))
                 .withColumn("source_year_month", file_period("source_file")))
    valid = (clean.clean_conformed(conformed, lookup).where(F.col("is_valid_trip"))
             .withColumn("pickup_ts", F.col("tpep_pickup_datetime").cast("timestamp")))
    counts = (valid.withWatermark("pickup_ts", delay)
              .groupBy(F.window("pickup_ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("valid_trips"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("pickup_hour"),
                      period_label(F.col("w.start").cast("timestamp_ntz")).alias("pickup_year_month"),
                      "valid_trips"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    with settings(spark, SMALL_STATE):
        return run_stream(writer, until_done, out_path)


def hourly_valid_counts(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """All hours counted so far: those written, and those the watermark still keeps open.

    Open hours are read from the stream's own saved state. Once no more input comes,
    this is the final count of every hour, including the last ones.
    """
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(out_path)
    hour = F.col("key.window.start").cast("timestamp_ntz")
    still_open = (spark.read.format("statestore").load(checkpoint)
                  .select(hour.alias("pickup_hour"), period_label(hour).alias("pickup_year_month"),
                          F.col("value.count").alias("valid_trips")))
    return closed.unionByName(still_open)
