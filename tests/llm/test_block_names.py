import hashlib
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabworks.llm.block_names import exact_duplicates
from tests.llm.helpers import documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", "a", "A", "É", "é", "abcdefgh" * 9, "ABCDEFGH" * 9, "abcdefgh" * 8 + "abcdefgi", "abcdefgh" * 8, " a",
       "abcd" * 3, "abcd" * 5, "efgh" + "abcd", "abcd" + "efgh", "\U0001F600" * 17, "\U0001F600" * 17, "line\nbreak", "line\nBreak"]


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return groups


def check(rows, found):
    groups = plain_groups(rows)
    assert len(found) == len(rows)
    texts = {d: (t or "").translate(LOWER) for d, t in rows}
    for r in found:
        group = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("block_chars", [4, 4096])
def test_groups_are_the_equal_texts(spark, block_chars):
    docs = documents(spark, ODD)
    check(list(enumerate(ODD)), exact_duplicates(docs, block_chars=block_chars).collect())


def test_hash_collisions_do_not_join_texts(spark):
    weak = lambda n, block: F.length(block).cast("long") if n < 2 else F.xxhash64(block)
    found = exact_duplicates(documents(spark, ODD), block_chars=4, pointer=weak).collect()
    check(list(enumerate(ODD)), found)


def test_one_of_repeated_rows_stays(spark):
    docs = documents(spark, [(1, "a"), (1, "A"), (1, "b"), (None, "b"), (None, None)])
    found = exact_duplicates(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 1, True), (1, 2, False), (1, 2, False), (1, 2, True), (1, 2, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_tables(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    check([(r.doc_id, r.text) for r in docs.collect()], exact_duplicates(docs).collect())


def test_sql_statement(spark, sf_small):
    import duckdb

    from cabworks.llm.queries import EXACT_DEDUP_SQL, exact_dedup

    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf_small}/documents.parquet'")
    rows = [tuple(r) for r in exact_dedup(spark, sf_small).collect()]
    assert sorted(rows) == sorted(duckdb.sql(EXACT_DEDUP_SQL).fetchall())
