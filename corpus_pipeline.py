"""From raw documents to a training mix, one stage after another.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with all
their columns as they were. ``run`` writes every stage's result as Parquet and reads it
back, so a stage can be restarted from the one before.

Documents without text, or without a letter in it, are dropped by the first stage.
Repeated rows are dropped as exact duplicates. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabworks.llm import block_names, decontaminate, language, mixing, near_duplicates
from cabworks.llm.staging import Stage, add_columns, keep_rows


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and fill in missing language labels.

    Labels stay missing where no language can be told, as when no document has one.
    """
    rows = docs.where(language.has_letter()).select(F.struct("*").alias("row"), "text")
    told = F.nullif(F.col("lang_pred"), F.lit(language.UNDETERMINED))
    lang = F.coalesce("row.lang", told).alias("lang")
    return language.identify_languages(rows, language.learn_languages(docs)).select(
        *[lang if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return keep_rows(docs, block_names.exact_duplicates(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that share four fifths of their five-word shingles."""
    return keep_rows(docs, near_duplicates.near_duplicates(docs, width=5, percent=80).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold much of a benchmark."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with how many copies and words of each.

    Columns ``copies`` and ``taken`` of the documents are kept; the new ones are then
    called ``copies_`` and ``taken_``.
    """
    return add_columns(docs, mixing.mix_sources(docs).where("taken > 0"), "copies", "taken")


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, stage = spark.read.parquet(f"{folder}/documents.parquet"), Stage(spark, "corpus")
    for _, step in STAGES:
        docs = stage.write(step(spark, docs, folder))
    return docs
