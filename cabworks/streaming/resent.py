"""Trips that were delivered before, recognised while files stream in."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabworks.operators.conform import conform_schema
from cabworks.operators.joins import bounded_broadcast
from cabworks.schema import TRIP_FIELDS, TRIP_KEY_COLUMNS, struct
from cabworks.sources.landing import FileNotLanded
from cabworks.streaming.jobs import read_landing_stream, run_stream

_KEY_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for n in TRIP_KEY_COLUMNS for f in struct(TRIP_FIELDS) if f.name == n)
#: Remembered trips: how often each came in a file, and when the file landed.
MEMORY_SCHEMA = f"{_KEY_DDL}, source_file string, landed_at timestamp, copies bigint, batch bigint"
RESENT_SCHEMA = f"{_KEY_DDL}, source_file string, copies bigint, earlier_copies bigint, batch bigint"

#: The same findings from a join of all files, as plain SQL.
RESENT_SQL = """
WITH counted AS (
  SELECT t.VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID AS pu_location_id,
         DOLocationID AS do_location_id, payment_type, passenger_count, trip_distance, total_amount, source_file,
         landed_at, count(*) AS copies
  FROM trip_records t JOIN landed_files l ON l.file_name = t.source_file GROUP BY ALL
), resent AS (
  SELECT f.* EXCLUDE (landed_at), CAST(coalesce(sum(e.copies), 0) AS BIGINT) AS earlier_copies
  FROM counted f LEFT JOIN counted e
    ON  e.vendor_id IS NOT DISTINCT FROM f.vendor_id
    AND e.tpep_pickup_datetime IS NOT DISTINCT FROM f.tpep_pickup_datetime
    AND e.tpep_dropoff_datetime IS NOT DISTINCT FROM f.tpep_dropoff_datetime
    AND e.pu_location_id = f.pu_location_id AND e.do_location_id = f.do_location_id
    AND e.payment_type IS NOT DISTINCT FROM f.payment_type
    AND e.passenger_count IS NOT DISTINCT FROM f.passenger_count
    AND e.trip_distance IS NOT DISTINCT FROM f.trip_distance
    AND e.total_amount IS NOT DISTINCT FROM f.total_amount
    AND (e.landed_at, e.source_file) < (f.landed_at, f.source_file)
    AND e.landed_at >= f.landed_at - INTERVAL 1440 HOUR
  GROUP BY ALL
)
SELECT * EXCLUDE (copies, earlier_copies), copies, earlier_copies FROM resent WHERE copies + earlier_copies > 1
"""


def count_resent(trips: DataFrame, name: str, landed_at: datetime, memory_days: int) -> DataFrame:
    """Trips of the file ``name`` with ``copies`` in it and ``earlier_copies`` in files that landed up to ``memory_days`` before.

    ``trips`` has a row for each trip and file. Trips are the same if equal in the nine key
    fields; NULL equals NULL and NaN equals NaN. Files that landed at one instant are ordered by name.
    """
    at, file = F.lit(landed_at), F.col("source_file")
    earlier = (F.col("landed_at") < at) | ((F.col("landed_at") == at) & (file < name))
    recent = F.col("landed_at") >= at - F.make_dt_interval(F.lit(memory_days))
    copies = lambda test: F.coalesce(F.sum(F.when(test, F.col("copies"))), F.lit(0)).cast("bigint")
    return (trips.where((file == name) | (earlier & recent)).groupBy(*TRIP_KEY_COLUMNS)
            .agg(copies(file == name).alias("copies"), copies(file != name).alias("earlier_copies"))
            .where("copies > 0").withColumn("source_file", F.lit(name)))


def recognise_resent_stream(spark: SparkSession, landing: str, listing: DataFrame, out: str, checkpoint: str,
                            memory_days: int = 60, until_done: bool = True) -> StreamingQuery:
    """Report trips that come several times, in one file or in files up to ``memory_days`` apart.

    Each delivered file is one Parquet file and is read in one batch, in the order they
    landed; ``listing`` (file_name, landed_at) says when. A batch writes its trips' counts to
    ``<out>/memory`` and its findings to ``<out>/resent``, each under its own number, so a batch
    that is repeated after a stop replaces what it wrote. Batches older than the memory are
    emptied; what remains is bounded by the deliveries of that time.
    """
    times = listing.select(F.col("file_name").alias("source_file"), "landed_at")

    def remember(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        counts = (conform_schema(batch, keep=("source_file",)).groupBy("source_file", *TRIP_KEY_COLUMNS)
                  .agg(F.count(F.lit(1)).alias("copies")).join(bounded_broadcast(times), "source_file", "left"))
        counts.write.mode("overwrite").parquet(f"{out}/memory/batch={number}")
        held = session.read.schema(MEMORY_SCHEMA).parquet(f"{out}/memory").where(F.col("batch") <= number)
        ages = {r.batch: r for r in held.groupBy("batch").agg(
            F.max("source_file").alias("name"), F.max("landed_at").alias("landed"),
            F.count_if(F.col("landed_at").isNull()).alias("lost")).collect()}
        if number not in ages:
            return
        now = ages[number]
        if now.lost:
            raise FileNotLanded(f"batch {number} has rows of a file that isn't listed")
        found = count_resent(held, now.name, now.landed, memory_days)
        found.where("copies + earlier_copies > 1").write.mode("overwrite").parquet(f"{out}/resent/batch={number}")
        for old, age in ages.items():
            if age.landed and (now.landed - age.landed).days >= memory_days + 1:
                held.limit(0).drop("batch").write.mode("overwrite").parquet(f"{out}/memory/batch={old}")

    writer = (read_landing_stream(spark, landing, files_per_batch=1).writeStream.foreachBatch(remember).option("checkpointLocation", checkpoint))
    return run_stream(writer, until_done)


def resent_trips(spark: SparkSession, out: str) -> DataFrame:
    """All findings so far."""
    return spark.read.schema(RESENT_SCHEMA).parquet(f"{out}/resent").select(
        *TRIP_KEY_COLUMNS, "source_file", "copies", "earlier_copies")
