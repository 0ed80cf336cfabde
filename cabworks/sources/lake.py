"""Parquet tables partitioned by period, replaced one period at a time.

A table is a folder ``<path>/<column>=<value>/`` per period. Writing a set of
periods replaces exactly those periods: the present ones by a dynamic
partition overwrite in one job, and the listed ones without rows by an empty
static overwrite of their folder, so an empty rerun clears its period. Other
periods are never touched. A stopped write leaves only hidden staging files,
and rerunning the same periods repairs the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabworks.session import settings

#: A task keeps this many periods' files open, so that it needn't sort its rows by period.
#: Rows of further periods in one task are sorted.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


@dataclass
class PeriodTable:
    spark: SparkSession
    path: str
    schema: T.StructType
    partition_col: str

    @property
    def data_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name != self.partition_col])

    def _partition_path(self, value: str) -> str:
        return f"{self.path.rstrip('/')}/{self.partition_col}={value}"

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self.schema).parquet(self.path).limit(0).collect()
            return True
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return False
            raise

    def read(self) -> DataFrame:
        """The table in its declared column order; empty before the first write."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).parquet(self.path)
                .select(*self.schema.fieldNames()))

    def replace_periods(self, df: DataFrame, periods: Sequence[str] | None = None) -> dict:
        """Replace the listed periods (default: those present) with ``df``'s rows.

        ``df`` rows outside ``periods`` are not written. Returns the rows
        written and the periods they fell in, both observed during the write;
        a listed period without rows is cleared.
        """
        rows = df.select(*self.schema.fieldNames())
        if periods is not None:
            rows = rows.where(F.col(self.partition_col).isin(list(periods)))
        obs = Observation("period_write")
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"),
                                F.collect_set(F.col(self.partition_col).cast("string")).alias("present"))
        with settings(self.spark, OPEN_FILES):
            (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition_col).parquet(self.path))
        result = obs.get
        present = set(result["present"] or [])
        for p in periods or ():
            if str(p) not in present:
                self.clear_period(p)
        return {"rows": int(result["rows"]), "present": sorted(present)}

    def clear_period(self, value: str) -> None:
        """Leave ``value``'s folder with no rows (an empty static overwrite)."""
        empty = self.spark.createDataFrame([], self.data_schema)
        empty.write.mode("overwrite").parquet(self._partition_path(value))

    def overwrite_all(self, df: DataFrame) -> None:
        """Full refresh: the table becomes exactly ``df``."""
        with settings(self.spark, OPEN_FILES):
            (df.select(*self.schema.fieldNames()).write.mode("overwrite")
             .option("partitionOverwriteMode", "static")
             .partitionBy(self.partition_col).parquet(self.path))

    def append(self, df: DataFrame) -> None:
        with settings(self.spark, OPEN_FILES):
            (df.select(*self.schema.fieldNames()).write.mode("append")
             .partitionBy(self.partition_col).parquet(self.path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace an unpartitioned table whole and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def enforce_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the job at the first NULL in ``columns``.

    The check runs inside the write's own tasks, so a violation aborts the
    write before anything is committed and costs no extra pass over the data.
    """
    return df.withColumns({
        c: F.when(F.col(c).isNull(),
                  F.raise_error(F.lit(f"constraint violated: NULL in required column {c}")))
             .otherwise(F.col(c))
        for c in columns})
