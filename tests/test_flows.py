"""Jobs without a plain-SQL statement, checked against brute-force versions."""

from pyspark.sql import functions as F

from cabworks.operators.conform import conform_schema
from cabworks.plans import cleaning, flows, modelling
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake
from cabworks.sources.catalog import publish
from cabworks.schema import BRONZE_COLUMNS, TRIP_COLUMNS, TRIP_KEY_COLUMNS


def test_lineage_stamps(spark, sf_small):
    out = cleaning.lineage_stamps(spark, sf_small, "2024-08")
    assert out.columns == BRONZE_COLUMNS
    d = Deployment(spark, sf_small)
    raw = d.tables.trip_records.where(F.col("source_file") == "trips_2024-08.parquet")
    want = conform_schema(raw)
    assert out.select(*TRIP_COLUMNS).exceptAll(want).count() == 0
    assert want.exceptAll(out.select(*TRIP_COLUMNS)).count() == 0
    stamps = out.agg(F.countDistinct("ingested_at").alias("n"), F.count_if(F.col("ingested_at").isNull()).alias("z"),
                     F.collect_set("source_file").alias("f"), F.collect_set("source_year_month").alias("p")).first()
    assert stamps.n == 1 and stamps.z == 0
    assert stamps.f == ["trips_2024-08.parquet"] and stamps.p == ["2024-08"]


def test_star_build_writes_the_fact_the_lazy_build_gives(spark, sf_small):
    written = flows.star_schema_build(spark, sf_small)
    lazy = modelling.fact_trips(spark, sf_small)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, lazy.collect()))
    again = flows.star_schema_build(spark, sf_small)
    assert sorted(r.trip_sk for r in again.collect()) == sorted(r.trip_sk for r in written.collect())


def test_trip_keys_are_unique_on_the_tables(spark, sf_mid):
    keys = modelling.trip_surrogate_key(spark, sf_mid)
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("trip_sk").alias("k"),
                     F.count_if(F.col("trip_sk").isNull()).alias("z")).first()
    assert stats.n == stats.k and stats.z == 0
    groups = keys.groupBy(*TRIP_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.max("dedup_seq").alias("m"),
                                                F.countDistinct("dedup_seq").alias("d"))
    assert groups.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_publishing_twice_changes_nothing(spark, sf_small):
    first = {(r.layer, r.dataset): (r.kind, r.row_count)
             for r in flows.layer_publication(spark, sf_small).collect()}
    assert len(first) == 9
    assert first[("gold", "stg_trips")][0] == "view"
    assert first[("gold", "fct_trips")][1] == first[("silver", "trips")][1]
    location = spark.sql("DESCRIBE TABLE EXTENDED silver.trips").where("col_name = 'Location'").first()
    tables = sorted(t.name for db in ("bronze", "silver", "gold") for t in spark.catalog.listTables(db))
    # Publishing the same lake again creates nothing new.
    lake_root = location.data_type.rsplit("/silver/", 1)[0].removeprefix("file:")
    publish(spark, flows.layer_datasets(Lake(spark, lake_root)))
    assert sorted(t.name for db in ("bronze", "silver", "gold") for t in spark.catalog.listTables(db)) == tables
    # Publishing another lake points the names at it.
    again = {(r.layer, r.dataset): (r.kind, r.row_count)
             for r in flows.layer_publication(spark, sf_small).collect()}
    assert again == first
    moved = spark.sql("DESCRIBE TABLE EXTENDED silver.trips").where("col_name = 'Location'").first()
    assert moved.data_type != location.data_type


def test_period_resolution():
    import datetime as dt

    from cabworks.plans.loading import resolve_period
    assert resolve_period("2024-08", "2024-09") == "2024-08"
    assert resolve_period(None, "2024-09") == "2024-09"
    assert resolve_period(None, None, dt.date(2025, 1, 15)) == "2024-12"
    assert resolve_period(None, None, dt.date(2025, 7, 1)) == "2025-06"


def test_skew_safe_numbering_on_the_tables(spark, sf_mid):
    from cabworks.operators import star
    d = Deployment(spark, sf_mid)
    silver = d.silver().cache()
    plain = star.occurrence_number(silver, hot_group_rows=None)
    one_bucket = star.occurrence_number(silver, hot_group_rows=1)
    assert one_bucket.exceptAll(plain).count() == 0 and plain.exceptAll(one_bucket).count() == 0
    split = star.occurrence_number(silver, hot_group_rows=1, bucket_rows=1)
    assert split.count() == silver.count()
    groups = split.groupBy(*TRIP_KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.max("dedup_seq").alias("m"), F.countDistinct("dedup_seq").alias("k"))
    assert groups.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("k"))).count() == 0
    rows_without_seq = split.drop("dedup_seq")
    assert rows_without_seq.exceptAll(silver).count() == 0 and silver.exceptAll(rows_without_seq).count() == 0
