"""The three layers as folders of Parquet tables under one root."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from cabworks.operators.corrections import PARTS, SUMMED
from cabworks.schema import BRONZE_SCHEMA, FACT_SCHEMA, INDICATOR_SCHEMA, SILVER_SCHEMA, struct
from cabworks.sources.lake import PeriodTable, write_table

#: Vendors seen per silver period: the small side table the vendor dimension
#: is rebuilt from, so a period refresh never rescans all of silver.
VENDOR_PERIODS_SCHEMA = T.StructType([T.StructField("vendor_id", T.IntegerType()),
                                      T.StructField("pickup_year_month", T.StringType())])
#: The bronze load each period was last published from, written after everything else.
PUBLISHED_SCHEMA = T.StructType([T.StructField("bronze_as_of", T.TimestampType()),
                                 T.StructField("period", T.StringType())])
#: Exact sums behind the indicators, and when the file whose trips they hold landed.
SUMS_SCHEMA = struct([("vendor_id", T.IntegerType()), ("trips", T.LongType()),
                      *[(f"{name}_{part}", kind) for name in SUMMED for part, kind in PARTS.items()],
                      ("delivered_at", T.TimestampType()), ("pickup_year_month", T.StringType())])
#: What a month's trips are summarised to for figures over spans of months.
SUMMARY_SCHEMA = struct([("trips", T.LongType()), ("routes", T.BinaryType()), ("fares", T.BinaryType()),
                         ("pickup_year_month", T.StringType())])


class Lake:
    """Bronze, silver and gold tables of one deployment.

    Bronze is partitioned by the requested period (``source_year_month``),
    silver and the fact by the pickup period, the indicators by month; the
    dimensions and the lookup are small whole tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = PeriodTable(spark, f"{self.root}/bronze/yellow_tripdata", BRONZE_SCHEMA,
                                  "source_year_month")
        self.silver = PeriodTable(spark, f"{self.root}/silver/trips", SILVER_SCHEMA,
                                  "pickup_year_month")
        self.fact = PeriodTable(spark, f"{self.root}/gold/fct_trips", FACT_SCHEMA,
                                "pickup_year_month")
        self.indicators = PeriodTable(spark, f"{self.root}/gold/mv_monthly_indicators",
                                      INDICATOR_SCHEMA, "year_month")
        self.vendor_periods = PeriodTable(spark, f"{self.root}/gold/_vendor_periods",
                                          VENDOR_PERIODS_SCHEMA, "pickup_year_month")

        self.published = PeriodTable(spark, f"{self.root}/gold/_published", PUBLISHED_SCHEMA, "period")
        self.indicator_sums = PeriodTable(spark, f"{self.root}/gold/_indicator_sums", SUMS_SCHEMA, "pickup_year_month")
        self.month_summaries = PeriodTable(spark, f"{self.root}/gold/month_summaries", SUMMARY_SCHEMA, "pickup_year_month")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write_whole(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Replace a small whole table and return it read back."""
        return write_table(df, self.path(layer, name))

    def has_whole(self, layer: str, name: str) -> bool:
        """Whether a whole table is there; a stopped write may have left an empty folder."""
        try:
            self.read_whole(layer, name)
            return True
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    def read_whole(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))
