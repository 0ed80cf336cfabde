"""Publishing the lake's tables under the bronze, silver and gold layer names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Published:
    layer: str
    name: str
    kind: str              # 'table' or 'view'
    path: str | None = None
    schema: T.StructType | None = None
    partition_col: str | None = None
    view_sql: str | None = None


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish(spark: SparkSession, datasets: Sequence[Published]) -> None:
    """Create the layer databases and register every dataset, idempotently.

    Tables are registered over their lake folders (so a rebuilt dimension is
    picked up, not copied); partitioned tables have their partitions
    recovered from the folder; views are replaced.
    """
    for layer in sorted({d.layer for d in datasets}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for d in datasets:
        name = f"{d.layer}.{d.name}"
        if d.kind == "view":
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {d.view_sql}")
            continue
        current, kind = _location(spark, name)
        if current is not None and current.rstrip("/") != _qualified(spark, d.path).rstrip("/"):
            if kind != "EXTERNAL":
                raise ValueError(f"{name} is a {kind} table elsewhere; not replacing it")
            spark.sql(f"DROP TABLE {name}")    # external: only the entry goes, the data stays
        part = f"PARTITIONED BY (`{d.partition_col}`)" if d.partition_col else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(d.schema)}) USING parquet "
                  f"{part} LOCATION '{d.path}'")
        if d.partition_col:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.sql(f"REFRESH TABLE {name}")


def _location(spark: SparkSession, name: str) -> tuple[str | None, str | None]:
    """Registered location and type (EXTERNAL, MANAGED, VIEW) of a table, if registered."""
    if not spark.catalog.tableExists(name):
        return None, None
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return info.get("Location"), info.get("Type")


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the catalog records it (with a scheme)."""
    return path if ":" in path.split("/")[0] else f"file:{path}"


def published_counts(spark: SparkSession, datasets: Sequence[Published]) -> DataFrame:
    """Layer, dataset, kind and current row count of each published dataset."""
    parts = [spark.table(f"{d.layer}.{d.name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(d.layer).alias("layer"), F.lit(d.name).alias("dataset"),
                     F.lit(d.kind).alias("kind"), "row_count")
             for d in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
