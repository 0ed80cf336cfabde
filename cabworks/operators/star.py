"""Star schema: date, vendor and payment dimensions, trip keys and the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabworks.functions import date_key, day_name, is_weekend, period_label
from cabworks.operators.joins import bounded_broadcast
from cabworks.session import checkpoint_root
from cabworks.schema import FACT_COLUMNS, PAYMENT_SCHEMA, TRIP_KEY_COLUMNS

# Vendor codes and their published names.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
UNKNOWN_VENDOR = "Unknown vendor"
# The payment dimension's member for codes outside the lookup.
UNKNOWN_PAYMENT = (-1, "Unknown", False)

#: A repeated-trip group of about this many rows or more is numbered by several tasks.
DEFAULT_HOT_GROUP_ROWS = 1_000_000
#: Rows per window task inside a hot group: it is split into ceil(n / this) ranges.
DEFAULT_BUCKET_ROWS = 1_000_000
#: Rows regenerated per task when a group of exact copies is expanded.
COPY_CHUNK_ROWS = 100_000
#: Sampled rows expected from a group at the hot threshold when looking for hot groups.
DETECTION_SAMPLE_ROWS = 2_000


def dim_date(trips: DataFrame) -> DataFrame:
    """One row per distinct non-NULL pickup date; observed dates only."""
    d = F.col("date_day")
    return (trips.select(F.col("pickup_date").alias("date_day"))
                 .where(d.isNotNull()).distinct()
                 .select(date_key(d).alias("date_id"), d,
                         F.year(d).alias("year"), F.month(d).alias("month"),
                         F.dayofmonth(d).alias("day"), period_label(d).alias("year_month"),
                         day_name(d).alias("day_of_week"), is_weekend(d).alias("is_weekend")))


def vendor_name(vendor: Column, names: dict[int, str] = VENDOR_NAMES,
                unknown: str = UNKNOWN_VENDOR) -> Column:
    expr = None
    for code, name in names.items():
        expr = (F.when(vendor == code, F.lit(name)) if expr is None
                else expr.when(vendor == code, F.lit(name)))
    return expr.otherwise(F.lit(unknown))


def dim_vendor(trips: DataFrame) -> DataFrame:
    """One row per distinct non-NULL vendor, named from the fixed list."""
    v = F.col("vendor_id")
    return (trips.select(v).where(v.isNotNull()).distinct()
                 .select(v, vendor_name(v).alias("vendor_name")))


def dim_payment_type(lookup: DataFrame) -> DataFrame:
    """The lookup plus the unknown member ``(-1, 'Unknown', false)``."""
    spark = lookup.sparkSession
    unknown = spark.createDataFrame([UNKNOWN_PAYMENT], PAYMENT_SCHEMA)
    return lookup.select(*PAYMENT_SCHEMA.fieldNames()).unionByName(unknown)


def _content_hash(cols: Sequence[str]) -> Column:
    return F.xxhash64(*cols) if cols else F.lit(0).cast("bigint")


def _order(cols: Sequence[str]) -> list[Column]:
    """Rows by the hash of these columns, and by the columns where hashes are equal."""
    return [_content_hash(cols), *[F.col(c).asc_nulls_last() for c in cols]]


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        eq = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def hot_groups(df: DataFrame, group_cols: Sequence[str], hot_group_rows: int,
               seed: int = 17) -> DataFrame:
    """Groups of about ``hot_group_rows`` rows or more, with their estimated size ``_rows``.

    One pass over a seeded sample finds them: a group at the threshold is expected to
    show ``DETECTION_SAMPLE_ROWS`` rows. The estimate only decides how many tasks number
    a group, never the numbers. There are at most some ``rows / hot_group_rows`` such
    groups; they are checkpointed, so later joins don't sample again.
    """
    checkpoint_root(df.sparkSession)
    fraction = min(1.0, DETECTION_SAMPLE_ROWS / max(hot_group_rows, 1))
    return (df.sample(fraction=fraction, seed=seed).groupBy(*group_cols)
            .agg((F.count(F.lit(1)) / fraction).cast("bigint").alias("_rows"))
            .where(F.col("_rows") > hot_group_rows)).checkpoint()


def occurrence_number(df: DataFrame, key_cols: Sequence[str] = TRIP_KEY_COLUMNS,
                      scope_col: str | None = "pickup_year_month", out: str = "dedup_seq",
                      hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
                      bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Number rows 1..n within groups of equal key values; remove nothing.

    NULL equals NULL and NaN equals NaN in a group. Rows of a group are ordered by the
    hash of every other column, then by those columns (NULLs last), so distinct rows get
    the same numbers on every run and under any partitioning, and exact copies take
    consecutive numbers. ``scope_col`` (the period, a function of the pickup time) joins
    the partition key so period filters stay below the window.

    A group of more than ``hot_group_rows`` rows would land in one task under a plain
    window. Such a group is cut into ceil(n / ``bucket_rows``) ranges of the hash, each
    numbered by its own task after copies are collapsed by a map-side combined
    aggregate; copies are expanded again in bounded chunks. Both ways give the same
    numbers, so a group may cross the threshold without any key changing.
    """
    part = ([scope_col] if scope_col and scope_col not in key_cols else []) + list(key_cols)
    order = [c for c in df.columns if c not in part]
    w = Window.partitionBy(*part).orderBy(*_order(order))
    if hot_group_rows is None:
        return df.withColumn(out, F.row_number().over(w).cast("int"))
    hot = hot_groups(df, part, hot_group_rows)
    if hot.isEmpty():
        return df.withColumn(out, F.row_number().over(w).cast("int"))
    hot = bounded_broadcast(hot.withColumn("_buckets", F.ceil(F.col("_rows") / bucket_rows)))
    on = _null_safe_on("t", "h", part)
    normal = df.alias("t").join(hot.alias("h"), on, "left_anti")
    heavy = (df.alias("t").join(hot.alias("h"), on, "inner")
             .select(*[F.col(f"t.{c}").alias(c) for c in df.columns], F.col("h._buckets")))
    numbered_normal = normal.withColumn(out, F.row_number().over(w).cast("int"))
    return numbered_normal.unionByName(_number_hot_groups(heavy, part, order, out))


def _negative_zeros(df: DataFrame, cols: Sequence[str]) -> Column:
    """Bit i is set where the i-th column is -0.0, which grouping turns into 0.0."""
    bits = [F.when(F.col(c).cast("string") == "-0.0", F.lit(1 << i)).otherwise(F.lit(0))
            for i, c in enumerate(cols)]
    return sum(bits, F.lit(0)).cast("bigint")


def _number_hot_groups(rows: DataFrame, part: list[str], order: list[str], out: str) -> DataFrame:
    cols = [c for c in rows.columns if c != "_buckets"]
    doubles = [c for c, kind in rows.dtypes if kind in ("double", "float")]
    share = _content_hash(order) / F.lit(2.0**64) + 0.5
    variants = (rows.withColumn("_signs", _negative_zeros(rows, doubles))
                .groupBy(*cols, "_buckets", "_signs").agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_b", F.floor(share * F.col("_buckets"))))
    before = Window.unboundedPreceding, -1
    local = Window.partitionBy(*part, "_b").orderBy(*_order(order), "_signs").rowsBetween(*before)
    variants = variants.withColumn("_local", F.coalesce(F.sum("_copies").over(local), F.lit(0)))
    totals = variants.groupBy(*part, "_b").agg(F.sum("_copies").alias("_in_bucket"))
    bucket_offsets = totals.withColumn("_first", F.coalesce(F.sum("_in_bucket").over(
        Window.partitionBy(*part).orderBy("_b").rowsBetween(*before)), F.lit(0))).drop("_in_bucket")
    placed = (variants.alias("t")
              .join(bounded_broadcast(bucket_offsets).alias("h"),
                    _null_safe_on("t", "h", [*part, "_b"]), "inner")
              .select(*[F.col(f"t.{c}") for c in [*cols, "_copies", "_signs", "_b"]],
                      (F.col("h._first") + F.col("t._local")).alias("_offset")))
    chunks = placed.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPY_CHUNK_ROWS))))
    # Distinct rows are spread by their range of the hash, copies by their chunk.
    spread = chunks.repartition(*[F.col(c) for c in part], F.col("_b"), F.col("_chunk"))
    lo = F.col("_offset") + F.col("_chunk") * COPY_CHUNK_ROWS + 1
    hi = F.least(F.col("_offset") + F.col("_copies"), lo + COPY_CHUNK_ROWS - 1)
    signed = {c: F.when(F.col("_signs").bitwiseAND(F.lit(1 << i)) != 0, F.lit(-0.0))
              .otherwise(F.col(c)).alias(c) for i, c in enumerate(doubles)}
    return (spread.withColumn(out, F.explode(F.sequence(lo, hi)))
                  .select(*[signed.get(c, F.col(c)) for c in cols], F.col(out).cast("int").alias(out)))


def key_encoding(cols: Sequence[str], null_token: str = "~", sep: str = "|") -> Column:
    """Text of the key fields: each cast to string, NULL as a token no cast yields."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in cols])


def surrogate_key(cols: Sequence[str] = (*TRIP_KEY_COLUMNS, "dedup_seq")) -> Column:
    """MD5 of the key encoding: unrounded values, stable across runs."""
    return F.md5(key_encoding(cols))


def fact_trips(silver: DataFrame, dates: DataFrame | None, payments: DataFrame,
               hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
               bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The trip fact: one row per silver row whose pickup date is in ``dates``.

    Invalid, anomalous and repeated trips are kept. ``payment_type_id`` is the
    dimension key equal to the raw code, or -1 when the code is NULL or
    unknown. The dimensions are small and broadcast after a size check; the
    occurrence window is the only shuffle. ``dates`` None stands for the dates of
    ``silver`` itself: their keys follow from the pickup date, without another scan.
    """
    numbered = occurrence_number(silver, hot_group_rows=hot_group_rows, bucket_rows=bucket_rows)
    keyed = numbered.withColumn("trip_sk", surrogate_key())
    if dates is None:
        dated = keyed.where(F.col("pickup_date").isNotNull()).withColumn("date_id", date_key("pickup_date"))
    else:
        date_side = bounded_broadcast(dates.select(F.col("date_day").alias("_date_day"), "date_id"))
        dated = keyed.join(date_side, F.col("pickup_date") == F.col("_date_day"), "inner")
    pay_side = bounded_broadcast(payments.select(
        F.col("payment_type").cast("bigint").alias("_payment_code"),
        F.col("payment_type").alias("_payment_key")))
    return (dated.join(pay_side, F.col("payment_type") == F.col("_payment_code"), "left")
                 .withColumn("payment_type_id", F.coalesce(F.col("_payment_key"), F.lit(-1)))
                 .select(*FACT_COLUMNS))

