import math
import random

from cabworks.llm import top_products as search

SCHEMA = "vec_id long, embedding array<float>, score int"


def plain_top(queries, vectors, k):
    """Ranks by comparing each query with every row."""
    whole = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    ints = lambda v: [max(-2**24, min(2**24, math.floor(64 * x))) for x in v]
    out = []
    for query_id, query, _ in queries:
        if query_id is None or not whole(query):
            continue
        scored = sorted((-sum(a * b for a, b in zip(ints(query), ints(v))), i) for i, v, _ in vectors
                        if i is not None and i != query_id and whole(v))
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def made_up(n: int, width: int, spread: float, seed: int = 0) -> list[tuple]:
    pick = random.Random(seed)
    # Eighths are exact as floats, and coarse values give many ties.
    return [(i, [round(pick.gauss(0, spread) * 8) / 8 for _ in range(width)], 0) for i in range(n)]


def check(spark, vectors, k, every=5):
    queries = [v for v in vectors if v[0] is None or v[0] % every == 0]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    found = search.top_products(frame(queries), frame(vectors), k).collect()
    assert sorted(map(tuple, found)) == plain_top(queries, vectors, k)


def test_equals_plain_search_with_ties(spark):
    check(spark, made_up(300, 3, .3), 20)
    check(spark, made_up(64, 17, 2.), 5)


def test_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VALUES", 200)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 5)
    check(spark, made_up(203, 4, .5), 7)


def test_fewer_rows_than_asked_for(spark):
    check(spark, made_up(6, 4, 1.), 20)
    check(spark, made_up(1, 4, 1.), 20)
    check(spark, [], 20)


def test_odd_rows(spark):
    odd = [(None, [1., 1.], 0), (1000, None, 0), (1005, [1., None], 0), (1010, [math.nan, 1.], 0), (1015, [math.inf, 1.], 0),
           (1020, [], 0), (1025, [1.], 0), (1030, [3e38, -3e38, 5.], 0), (1035, [-0.0, 1e-30, -1e-30], 0), (1040, [0., 0., 0.], 0)]
    check(spark, made_up(40, 3, 1.) + odd, 20)


def test_repeated_rows_are_rows_of_their_own(spark):
    twice = spark.createDataFrame([(1, [1.], 0), (2, [1.], 0), (2, [1.], 0)], SCHEMA)
    found = search.top_products(twice.where("vec_id = 1"), twice, 5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 4096), (2, 2, 4096)]
