"""Profiles count values of every type exactly, with tasks of bounded size."""

from decimal import Decimal

from cabworks.operators.profile import delivery_profile


def test_values_of_every_type_are_counted(spark, capsys):
    rows = spark.createDataFrame(
        [("a_2024-01.parquet", 1, 0.0, "7", Decimal("1.50")), ("a_2024-01.parquet", 3, -0.0, "x", Decimal("2.50")),
         ("a_2024-01.parquet", None, float("nan"), "x", None)],
        "source_file string, whole int, fraction double, word string, exact decimal(5,2)")
    found = delivery_profile(rows, rows.select(rows.source_file.alias("file_name")).distinct())
    got = {r.column_name: (r.row_count, round(r.null_share * 3), r.distinct_count, r.mean_value) for r in found.collect()}
    assert got == {"whole": (3, 1, 2, 2.0), "fraction": (3, 0, 2, 0.0), "word": (3, 0, 2, None), "exact": (3, 1, 2, 2.0)}
    found.explain("extended")
    assert "RebalancePartitions" in capsys.readouterr().out
