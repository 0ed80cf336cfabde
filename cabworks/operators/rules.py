"""Validity and anomaly rules and the labelling that applies them.

A rule is a condition and an output label. Labelling joins the labels of the
rules that fire, in rule order, with ``', '``; a rule whose condition is NULL
does not fire. The flags are derived from the joined labels, never from an
``AND`` of the conditions, which would be NULL whenever an operand is.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabworks.functions import join_labels


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    fires: Callable[[], Column]


#: Longest normal trip, in minutes, and farthest normal distance, in miles.
MAX_DURATION_MINUTES = 360
MAX_DISTANCE_MILES = 100.0
#: Rate codes of the official dictionary.
KNOWN_RATE_CODES = [1, 2, 3, 4, 5, 6]


def _both_times_present() -> Column:
    return F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()


# Validity rules, in output order. The labels are output values and stay as written.
VALIDITY_RULES = [
    Rule("missing_times", "datas de embarque/desembarque ausentes",
         lambda: ~_both_times_present()),
    Rule("dropoff_before_pickup", "desembarque anterior ao embarque",
         lambda: _both_times_present()
         & (F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"))),
    Rule("negative_distance", "distância negativa",
         lambda: F.col("trip_distance") < 0),
    Rule("negative_total", "valor total negativo",
         lambda: F.col("total_amount") < 0),
    Rule("rate_code_outside_dictionary", "tipo de tarifa fora do dicionário",
         lambda: F.col("rate_code_id").isNotNull() & ~F.col("rate_code_id").isin(KNOWN_RATE_CODES)),
]

# Anomaly conditions, in output order. They flag a trip without invalidating it.
ANOMALY_RULES = [
    Rule("long_duration", "duração acima de 6 horas",
         lambda: F.col("trip_duration_minutes") > MAX_DURATION_MINUTES),
    Rule("long_distance", "distância acima de 100 milhas",
         lambda: F.col("trip_distance") > MAX_DISTANCE_MILES),
    Rule("no_passenger", "sem passageiro registrado",
         lambda: F.col("passenger_count") == 0),
    Rule("zero_distance_with_fare", "distância zero com tarifa cobrada",
         lambda: (F.col("trip_distance") == 0) & (F.col("fare_amount") > 0)),
]

VALIDITY_LABELS = [r.label for r in VALIDITY_RULES]
ANOMALY_LABELS = [r.label for r in ANOMALY_RULES]


def reason_column(rules: list[Rule]) -> Column:
    """Joined labels of the firing rules, NULL when none fires."""
    return join_labels([F.when(r.fires(), F.lit(r.label)) for r in rules])


def add_validity(df: DataFrame, rules: list[Rule] = VALIDITY_RULES) -> DataFrame:
    """Add ``is_valid_trip`` and ``invalid_reason``; no row is dropped."""
    return (df.withColumn("invalid_reason", reason_column(rules))
              .withColumn("is_valid_trip", F.col("invalid_reason").isNull()))


def add_anomaly(df: DataFrame, rules: list[Rule] = ANOMALY_RULES) -> DataFrame:
    """Add ``is_anomaly`` and ``anomaly_reason``; independent of validity."""
    return (df.withColumn("anomaly_reason", reason_column(rules))
              .withColumn("is_anomaly", F.col("anomaly_reason").isNotNull()))


def valid_revenue() -> Column:
    """The total when the payment kind is valid, else 0.0 (flag false or NULL)."""
    return (F.when(F.col("is_valid_payment") == F.lit(True), F.col("total_amount"))
             .otherwise(F.lit(0.0)))
