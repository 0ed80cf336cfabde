from pyspark.sql import functions as F

from cabworks.llm.language import identify_languages, learn_languages
from tests.llm.helpers import documents


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    trees = learn_languages(docs.where(part != 1))
    found = identify_languages(docs.where(part == 1), trees).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_code_lengths_sum_to_one(spark):
    """The probabilities of all next bytes in a context add up to at most 1, and near it."""
    import numpy as np

    docs = documents(spark, ["abracadabra abracadabra", "banana bandana"])
    trees = learn_languages(docs, depth=2)
    for context in (b"ab", b"zz", b"an"):
        strings = np.array([context[0] << 16 | context[1] << 8 | b for b in range(256)], np.uint32)
        total = np.exp2(-trees.code_lengths(strings, 2)[:, 0].astype(float)).sum()
        assert 0.5 < total <= 1.0001


def test_result_does_not_depend_on_neighbours(spark):
    labelled = documents(spark, ["the cat and the dog"] * 3).union(
        documents(spark, ["der hund und die katze"] * 3).withColumn("lang", F.lit("de")))
    trees = learn_languages(labelled)
    texts = ["the dog", "die katze", "the dog und die katze"]
    alone = [trees.total_bits([t])[0].round(2).tolist() for t in texts]
    assert trees.total_bits(texts).round(2).tolist() == alone


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "123 !?", "日本", "a", (None, "the cat " * 50_000)])
    trees = learn_languages(documents(spark, ["the cat", None]))
    found = {r.text[:3] if r.text else r.text: r.lang_pred for r in identify_languages(docs, trees).collect()}
    assert found == {None: "und", "": "und", "123": "und", "日本": "en", "a": "en", "the": "en"}
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
