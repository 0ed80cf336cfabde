"""Loading the input tables of a deployment folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("trip_records", "bronze_trips", "payment_codes", "payment_code_changes",
               "landed_files")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class TripTables:
    """The landed trip rows and the state and lookups the loading jobs meet.

    ``trip_records`` holds the rows of every landed file with the file's name
    in ``source_file``; ``landed_files`` lists the landing folder;
    ``bronze_trips`` is bronze as already loaded; ``payment_codes`` is the
    payment lookup and ``payment_code_changes`` a batch of changes to it.
    """
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def trip_records(self) -> DataFrame:
        return self.table("trip_records")

    @property
    def bronze_trips(self) -> DataFrame:
        return self.table("bronze_trips")

    @property
    def payment_codes(self) -> DataFrame:
        return self.table("payment_codes")

    @property
    def payment_code_changes(self) -> DataFrame:
        return self.table("payment_code_changes")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")
