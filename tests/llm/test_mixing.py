import numpy as np
import pytest

from cabworks.llm.mixing import balance, mix_sources, source_targets
from tests.llm.helpers import documents


def test_targets():
    assert source_targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})
    assert source_targets({"a": 0, "b": 10}) == {"a": 0, "b": 15}
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}
    assert source_targets({chr(97 + i): 10 for i in range(4)})["d"] == pytest.approx(60 * 5 / 13 if 60 * 5 / 13 < 20 else 20)


@pytest.mark.parametrize("seed", range(5))
def test_balance_keeps_totals(seed):
    rng = np.random.default_rng(seed)
    chance, size = rng.random(500), rng.integers(1, 400, 500)
    p = balance(chance, size, seed, land=False)
    assert ((p > 0) & (p < 1)).sum() <= 2
    assert p.sum() == pytest.approx(chance.sum()) and (p * size).sum() == pytest.approx((chance * size).sum())
    landed = balance(chance, size, seed, land=True)
    assert set(landed) <= {0.0, 1.0} and abs((landed * size).sum() - (chance * size).sum()) <= 2 * size.max()


def test_inclusion_probabilities_are_kept():
    chance, size = np.array([0.2, 0.5, 0.9, 0.4, 0.7]), np.array([5, 9, 2, 2, 7])
    drawn = np.mean([balance(chance, size, seed, land=True) for seed in range(4000)], axis=0)
    assert np.abs(drawn - chance).max() < 0.04


@pytest.mark.parametrize("group_rows", [16, 4096])
def test_words_taken_are_near_the_targets(spark, sf_small, group_rows):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = mix_sources(docs, group_rows=group_rows).collect()
    assert len(rows) == docs.count()
    largest = max(r.size for r in rows)
    taken, target = {}, {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.taken
    assert all(abs(t - target) <= 2 * largest for (target, _), t in taken.items())
    again = mix_sources(docs.repartition(5), group_rows=group_rows).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a b c", (2, "a b c"), (None, "d"), " \n"]).withColumnRenamed("n_chars", "size")
    rows = mix_sources(docs).collect()
    assert len(rows) == 6 and all(r.taken == 0 for r in rows if r.size == 0)
    assert sum(r["size"] for r in rows) == 7
    assert mix_sources(docs.limit(0)).count() == 0
