import hashlib
import random

from pyspark.sql import functions as F

from cabworks.llm import conversation_trie
from cabworks.llm.queries import trie_digest

SCHEMA = "conv_id long, turn int, role string, text string"


def rows_of(spark, said: dict[int, list]):
    """One row for each turn, and all conv_ids."""
    rows = [(c, i, *turn) for c, turns in said.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in said], "conv_id long")


def plain_trie(said: dict[int, list]) -> dict:
    """Every node's figures by looking at all conversations for each prefix."""
    said = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in said.items()}
    members = {}
    for c, turns in said.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    out = {}
    for prefix, held in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = ",".join(str(c) for c in sorted(held) if said[c] == prefix)
        out[min(held), len(prefix)] = (
            parent, len(held), sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(q[:len(p)] == p and q != p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(trie) -> dict:
    rows = trie_digest(trie).collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def made_up(seed: int, n: int) -> dict[int, list]:
    """Conversations made up for this test: few different turns, so that many prefixes are shared."""
    pick = random.Random(seed)
    turn = lambda: pick.choice([("user", "a"), ("user", "bb"), ("assistant", "a"), (None, "ccc"), ("user", None), ("user", "é" * 7)])
    return {c * 3 % 1000: [("system", "same")] * (c % 5 > 0) + [turn() for _ in range(pick.randrange(5))] for c in range(n)}


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", 7)
    said = made_up(1, 150)
    assert found(conversation_trie.build_trie(*rows_of(spark, said))) == plain_trie(said)


def test_shards_do_not_matter(spark):
    said = made_up(2, 120) | {-5: [], 5000: [("user", "x")] * 300}
    turns, ids = rows_of(spark, said)
    assert found(conversation_trie.build_trie(turns.repartition(23), ids)) == plain_trie(said)


def test_odd_rows(spark):
    turns = spark.createDataFrame([(None, 0, "user", "lost"), (1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"),
                                   (2, 7, "", "")], SCHEMA).withColumn("key", F.lit(1))
    assert found(conversation_trie.build_trie(turns)) == plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert found(conversation_trie.build_trie(turns.limit(0))) == {}


def test_role_and_text_are_told_apart(spark):
    said = {1: [("ab", "c")], 2: [("a", "bc")], 3: [("a:b", "c")]}
    assert found(conversation_trie.build_trie(*rows_of(spark, said))) == plain_trie(said)
