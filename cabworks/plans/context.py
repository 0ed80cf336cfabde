"""What the jobs share: the input tables, the landing, the lookup, silver."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabworks.operators import clean, star
from cabworks.sources.landing import Landing
from cabworks.sources.lookup import read_lookup
from cabworks.sources.tables import TripTables

#: Period used by the single-period jobs when none is given: the month whose
#: file was delivered again after bronze first loaded it.
DEFAULT_PERIOD = "2024-08"


class Deployment:
    """Lazy frames over one folder of input tables.

    ``landing`` gives delivered files that are not in these tables.
    """

    def __init__(self, spark: SparkSession, folder: str, landing: Landing | None = None):
        self.spark = spark
        if landing is not None:
            self.landing = landing
        self.folder = folder
        self.tables = TripTables(spark, folder)

    @cached_property
    def landing(self) -> Landing:
        return Landing(rows=self.tables.trip_records, listing=self.tables.landed_files)

    @cached_property
    def _lookup(self) -> tuple[DataFrame, int]:
        return read_lookup(self.tables.payment_codes)

    @property
    def lookup(self) -> DataFrame:
        """The payment lookup, validated (unique, complete key) on first use."""
        return self._lookup[0]

    @property
    def lookup_rows(self) -> int:
        return self._lookup[1]

    @cached_property
    def landed_periods(self) -> list[str]:
        return self.landing.landed_periods()

    def silver(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Silver rows of the listed periods (default: every landed period)."""
        periods = list(periods) if periods is not None else self.landed_periods
        return clean.clean_landed(self.landing.rows, self.lookup, periods,
                                  lookup_rows=self.lookup_rows, files=self.landing.files_of(periods))

    def silver_from_bronze(self, bronze: DataFrame) -> DataFrame:
        """Silver of bronze rows, each cleaned for its own load period."""
        return clean.clean_conformed(bronze, self.lookup, lookup_rows=self.lookup_rows)

    def dims(self, silver: DataFrame) -> dict[str, DataFrame]:
        return {
            "dim_date": star.dim_date(silver),
            "dim_vendor": star.dim_vendor(silver),
            "dim_payment_type": star.dim_payment_type(self.lookup),
        }

    def fact(self, silver: DataFrame, hot_group_rows: int | None = star.DEFAULT_HOT_GROUP_ROWS
             ) -> DataFrame:
        return star.fact_trips(silver, None, star.dim_payment_type(self.lookup),
                               hot_group_rows=hot_group_rows)
