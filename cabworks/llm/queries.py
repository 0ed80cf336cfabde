"""The corpus operators applied to the tables of a folder.

``documents`` holds doc_id, text, lang and source, ``labels`` a 0/1 mark ``toxic``
for some documents, and ``benchmark`` the texts of a test set (item_id, text).
Language and toxicity are learned from two thirds of the documents, drawn by id.
The other third is marked ``held_out``, so that accuracy can be measured on it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabworks.llm import (block_names, chat, conversation_trie, decontaminate, language, mixing, near_duplicates,
                          personal_data, secrets, token_counts, top_products, toxicity)

#: The groups of equal texts and which row stays, as plain SQL.
EXACT_DEDUP_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """A third of all ids by their checksum; rows without id are not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _to_learn(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("doc_id").isNotNull() & ~held_out())


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as spans and their digest."""
    return secrets.find_secrets(documents(spark, folder))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its equals stays."""
    return block_names.exact_duplicates(documents(spark, folder)).drop("row_key")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(documents(spark, folder)).drop("row_key")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = documents(spark, folder)
    trees = language.learn_languages(_to_learn(docs))
    return language.identify_languages(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as spans and their digest."""
    found = personal_data.find_personal_data(documents(spark, folder)).select("doc_id", "personal")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("personal", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    number = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[number(kind) for kind in personal_data.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix_sources(documents(spark, folder)).drop("row_key")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    grammar = toxicity.learn_grammar(_to_learn(docs), _to_learn(labels))
    return toxicity.score_toxicity(docs, grammar).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark, and whether that contaminates it."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.contamination(documents(spark, folder), benchmark).select(
        "doc_id", *[f"overlap.{c}" for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated", "matches")])


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, by default with the 32k byte-pair model in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(documents(spark, folder), model_file).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def formatted_digest(formatted: DataFrame, template: chat.Template = chat.Template()) -> DataFrame:
    """What each formatted conversation holds, read back from its text and loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select("conv_id", "formatted", "valid", chat.read_turns(F.col("formatted"), template).alias("turns"),
                             chat.learned_text(F.col("segments")).alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))


def trie_digest(trie: conversation_trie.Trie) -> DataFrame:
    """One row for each node of the trie, with a digest of the conversations that end there."""
    return trie.nodes.join(conversation_trie.end_digests(trie), "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def runs_digest(found: DataFrame) -> DataFrame:
    """For every document, how many runs it has, the longest one, and digests of all runs and of the text without repeats."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"), "runs", "collapsed")
            .select("doc_id", "n_runs", "start", "length", "period",
                    F.expr("length * 1000 DIV period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner products."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products.top_products(vectors.where("vec_id % 20 = 0"), vectors, 20)
