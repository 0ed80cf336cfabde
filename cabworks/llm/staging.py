"""Intermediate tables and row handles shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabworks.session import new_workspace


class Stage:
    """Parquet tables of one run, in a fresh folder under ``spark.checkpoint.dir``.

    Writing an intermediate table cuts its lineage: later steps read it from
    shared storage, so a lost executor costs its running tasks only, and values
    that depend on the partitioning (such as generated names) are fixed once.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_workspace(spark, name)
        self._tables = 0

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self._tables}"
        self._tables += 1
        schema = df.schema
        df.write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)


def row_key() -> Column:
    """Handle of a document row that is the same on every read: a hash of its text.

    Used together with ``doc_id``, so it only has to tell apart rows that share an id.
    """
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores behind it until no column in ``taken`` has it."""
    while name.lower() in {c.lower() for c in taken}:
        name += "_"
    return name


def keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, beside a key that is never null; rows without id count as having the smallest."""
    return docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(-2**63)).alias("_id"), row_key().alias("_key"))


def _keys(decisions: DataFrame, *columns: str) -> DataFrame:
    return decisions.select(F.coalesce("doc_id", F.lit(-2**63)).alias("_id"), F.col("row_key").alias("_key"), *columns)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and row_key are in ``kept``; of repeated rows one stays."""
    return (keyed(docs).join(_keys(kept), ["_id", "_key"], "left_semi")
            .dropDuplicates(["_id", "_key"]).select("row.*"))


def add_columns(docs: DataFrame, decisions: DataFrame, *sums: str) -> DataFrame:
    """One row for each distinct doc_id and row_key, with columns of ``decisions`` added up.

    Where ``docs`` has a column of that name already, the new one gets underscores behind its name.
    """
    totals = _keys(decisions, *sums).groupBy("_id", "_key").agg(*[F.sum(name).alias(name) for name in sums])
    rows = keyed(docs).dropDuplicates(["_id", "_key"]).join(totals, ["_id", "_key"])
    return rows.select("row.*", *[F.col(name).alias(free_name(name, docs.columns)) for name in sums])
