import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents

#: Columns that steps of the pipeline might want for themselves.
CLASHING = ["score", "lang_pred", "overlap", "_id", "_key", "copies", "taken", "row", "_found", "kept", "Size"]


def test_near_copies_from_four_fifths_are_dropped(spark):
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    # Sets of 196 and 239 shingles (similarity 0.82), and of 196 and 248 (0.79).
    docs = documents(spark, [say("a", 200), say("a", 243), say("b", 200), say("b", 252), None])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2, 3, 4]


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_without_language_labels_are_kept(spark, label):
    docs = documents(spark, ["the cat and the dog", "der Hund", None, "", "12 !?"]).withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, label), (1, label)]


@pytest.fixture()
def folder(spark, tmp_path):
    """A benchmark of one passage, and documents: clean, repeated, nearly repeated, contaminated, empty."""
    passage = " ".join(f"passage{i}" for i in range(30))
    long = " ".join(f"word{i}" for i in range(300))
    texts = [(0, "a short clean text"), (1, "A short clean TEXT"), (2, long), (3, long + " end"), (4, f"{passage} and more"),
             (5, None), (6, ""), (7, "another clean text"), (7, "another clean text"), (8, "12 - 34"), (None, "a text without an id")]
    docs = documents(spark, texts)
    docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in CLASHING]).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        added = ["copies_", "taken_"] if name == "mix" else []
        assert kept.columns == docs.columns + added
        rows = kept.select(docs.columns).collect()
        assert rows and {tuple(r) for r in rows} <= given, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_run(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in mix.collect()}
    # Which of the clean texts the mix takes is drawn; nothing else may be among them.
    assert kept and kept <= {None, 1, 2, 3, 7} and not {2, 3} <= kept
    assert mix.where("taken_ <= 0 OR copies_ <= 0").count() == 0
