"""The payment-code lookup: validated reads and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.schema import PAYMENT_COLUMNS, PAYMENT_SCHEMA


class LookupKeyError(ValueError):
    """The lookup key is NULL or repeated, or a required value is NULL."""


def lookup_violations(lookup: DataFrame, key: str = "payment_type") -> dict[str, int]:
    """Rows, NULL counts per column and repeated key values, in one small job."""
    others = [c for c in PAYMENT_COLUMNS if c != key]
    row = lookup.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count(F.col(key)).alias("keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PAYMENT_COLUMNS],
    ).first()
    out = {f"null_{c}": int(row[f"null_{c}"]) for c in [key, *others]}
    out["repeated_keys"] = int(row["keys"]) - int(row["distinct_keys"])
    out["rows"] = int(row["rows"])
    return out


def validate_lookup(lookup: DataFrame, key: str = "payment_type") -> int:
    """Raise unless the key is unique and nothing is NULL; return the row count."""
    v = lookup_violations(lookup, key)
    bad = {k: n for k, n in v.items() if k != "rows" and n}
    if bad:
        raise LookupKeyError(f"payment lookup fails its constraints: {bad}")
    return v["rows"]


def read_lookup(lookup: DataFrame) -> tuple[DataFrame, int]:
    """The lookup's three columns, exactly as stored, after validation."""
    df = lookup.select(*[F.col(f.name).cast(f.dataType) for f in PAYMENT_SCHEMA.fields])
    return df, validate_lookup(df)


def upsert_lookup(current: DataFrame, changes: DataFrame, key: str = "payment_type",
                  version: str = "changed_at") -> DataFrame:
    """Apply a batch of changes: new codes inserted, existing ones overwritten.

    Per code the batch row with the greatest ``version`` wins; rows equal in
    code and version are copies, so ties do not matter. Codes absent from the
    batch keep their values. Text is taken exactly as typed.
    """
    values = [c for c in PAYMENT_COLUMNS if c != key]
    newest = (changes.groupBy(key)
              .agg(F.max_by(F.struct(*values), F.col(version)).alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in values]))
    kept = current.select(*PAYMENT_COLUMNS).join(newest.select(key), key, "left_anti")
    return kept.unionByName(newest)


def read_lookup_jdbc(spark, url: str, table: str = "payment_type_reference",
                     properties: dict[str, str] | None = None) -> tuple[DataFrame, int]:
    """The lookup read from a relational store over JDBC, validated like any other."""
    from cabworks.sources.jdbc import JdbcTable
    return read_lookup(JdbcTable(url, table, dict(properties or {})).read(spark))
