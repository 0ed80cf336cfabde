"""The landing folder: delivered monthly trip files and their listing.

A landing is two frames: ``rows``, the raw rows of every delivered file with
the file's base name in ``source_file``, and ``listing``, one row per file
(``file_name``, ``landed_at``, ``file_bytes``). Jobs read a period by filtering
``rows`` on the file name, which Parquet pushes down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabworks.functions import FILE_PERIOD_PATTERN, base_name, file_period
from cabworks.operators.conform import conform_schema


class FileNotLanded(LookupError):
    """The file of a requested period is not in the landing listing."""


@dataclass
class Landing:
    rows: DataFrame
    listing: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, glob: str = "*.parquet") -> "Landing":
        """Read a folder of delivered files.

        The listing reads file metadata only (the content column is pruned).
        Files with equal columns are read in one scan. Each such group is conformed
        on its own before the union, because a column may change type between
        deliveries and a merged read would fail.
        """
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
                   .select(base_name("path").alias("file_name"),
                           F.col("modificationTime").alias("landed_at"),
                           F.col("length").alias("file_bytes")))
        names = [r.file_name for r in listing.select("file_name").collect()]
        alike: dict[str, list[str]] = {}
        for path in sorted(f"{folder.rstrip('/')}/{n}" for n in names):
            alike.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
        if not alike:
            raise FileNotLanded(f"no delivered files in {folder}")
        parts = [conform_schema(spark.read.parquet(*paths).withColumn("source_file", F.col("_metadata.file_name")),
                                keep=("source_file",)) for paths in alike.values()]
        return cls(rows=reduce(DataFrame.unionByName, parts), listing=listing)

    def landed_periods(self, pattern: str = FILE_PERIOD_PATTERN) -> list[str]:
        """Periods of the listed files, in order (one small row per file)."""
        rows = (self.listing.select(file_period("file_name", pattern).alias("p"))
                .where(F.col("p").isNotNull()).distinct().collect())
        return sorted(r.p for r in rows)

    def require_landed(self, period: str) -> str:
        """The listed file of ``period``, whatever its prefix; fails when there isn't exactly one."""
        names = self.files_of([period])
        if not names:
            raise FileNotLanded(f"no file of {period} has landed")
        if len(names) > 1:
            raise ValueError(f"several files of {period} have landed: {', '.join(names)}")
        return names[0]

    def files_of(self, periods: Sequence[str]) -> list[str]:
        """Names of the listed files of some periods (one small row per file)."""
        rows = self.listing.where(file_period("file_name").isin(list(periods))).select("file_name").distinct().collect()
        return sorted(r.file_name for r in rows)

    def require_all_landed(self, periods: Sequence[str]) -> None:
        """Fail when a file of any of the periods is not listed."""
        missing = sorted(set(periods) - set(self.landed_periods()))
        if missing:
            raise FileNotLanded(f"no file has landed of {', '.join(missing)}")

    def period_rows(self, period: str) -> DataFrame:
        """Every raw row of the period's file, unfiltered; fails if not landed."""
        name = self.require_landed(period)
        return self.rows.where(F.col("source_file") == name)

    def files_rows(self, file_names: Sequence[str]) -> DataFrame:
        return self.rows.where(F.col("source_file").isin(list(file_names)))
