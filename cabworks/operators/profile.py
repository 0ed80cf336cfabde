"""Column profiles of delivered files, each next to the delivery before it."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabworks.functions import file_period


def delivery_profile(rows: DataFrame, listing: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per listed file and column: rows, share of NULLs, different values and mean.

    NaN is one value, -0.0 equals 0.0, and means skip NULL and NaN; other than numeric
    columns have none. ``previous_*`` is the same figure of the nearest earlier period's
    file, by the periods in the file names. Equal values are counted together inside the
    tasks, so a column that hardly varies costs hardly any shuffle. Tasks get rows of a
    bounded size, since those of a whole scan task can have more values than its memory holds.
    """
    fields = [f for f in rows.schema.fields if f.name != file_col]

    # Values keep their type where it's a small one, as text takes more memory and time.
    slots = {"fraction": (T.DoubleType, T.FloatType), "whole": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
             "moment": (T.TimestampNTZType,)}
    kinds = {"fraction": "double", "whole": "bigint", "moment": "timestamp_ntz", "text": "string"}
    numeric = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.NumericType)]

    def entry(i: int, f: T.StructField):
        slot = next((s for s, types in slots.items() if isinstance(f.dataType, types)), "text")
        return F.struct(F.lit(i).alias("column"), *[
            (F.col(f"`{f.name}`") if s == slot else F.lit(None)).cast(kind).alias(s) for s, kind in kinds.items()])

    values = (rows.hint("rebalance")
              .select(F.col(file_col).alias("file_name"), F.inline(F.array(*[entry(i, f) for i, f in enumerate(fields)])))
              .groupBy("file_name", "column", *kinds).agg(F.count(F.lit(1)).alias("n")))
    number = F.when(F.col("column").isin(numeric), F.coalesce("fraction", F.col("whole").cast("double"), F.col("text").cast("double")))
    number = F.nanvl(number, F.lit(None).cast("double"))
    missing = reduce(and_, [F.col(s).isNull() for s in kinds])
    found = values.groupBy("file_name", "column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n"))).alias("nulls"), F.count_if(~missing).alias("different"),
        F.sum(F.when(number.isNotNull(), F.col("n"))).alias("numbers"), F.sum(number * F.col("n")).alias("total"))
    found = found.withColumn("column_name", F.array(*[F.lit(f.name) for f in fields])[F.col("column")])
    names = F.array(*[F.lit(f.name) for f in fields])
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    profile = (listing.select("file_name", F.explode(names).alias("column_name"))
               .join(found, ["file_name", "column_name"], "left")
               .select("file_name", "column_name", count("rows").alias("row_count"),
                       F.when(F.col("rows") > 0, count("nulls") / F.col("rows")).alias("null_share"),
                       count("different").alias("distinct_count"),
                       F.when(F.col("numbers") > 0, F.col("total") / F.col("numbers")).alias("mean_value")))
    period = file_period("file_name")
    before = Window.partitionBy("column_name", period.isNull()).orderBy(period, "file_name")
    earlier = {f"previous_{c}": F.when(period.isNotNull(), F.lag(c).over(before))
               for c in ("null_share", "distinct_count", "mean_value")}
    return profile.withColumns(earlier)
