"""Keys and dependencies against a plain search over all sets."""

import math
import random
from itertools import combinations

import pytest

from cabworks.operators import dependencies

COLUMNS = ["a", "b", "c", "d", "e"]


def plain_findings(rows, largest):
    rows = set(repr([x + 0.0 if isinstance(x, float) else x for x in r]) for r in rows)
    rows = [eval(r, {"nan": "NaN"}) for r in rows]
    agree = lambda s, x, y: all(x[i] == y[i] for i in s)
    pairs = [(x, y) for i, x in enumerate(rows) for y in rows[:i]]
    found = []
    for size in range(largest + 1):
        for s in combinations(range(len(COLUMNS)), size):
            if any(kind == "key" and set(held) <= set(s) for kind, held, _ in found):
                continue
            alike = [(x, y) for x, y in pairs if agree(s, x, y)]
            if not alike:
                found.append(("key", s, None))
                continue
            found += [("determines", s, c) for c in range(len(COLUMNS)) if c not in s and all(x[c] == y[c] for x, y in alike)
                      and not any(kind != "key" and c == d and set(held) <= set(s) for kind, held, d in found)]
    return sorted((k, [COLUMNS[i] for i in s], c if c is None else COLUMNS[c]) for k, s, c in found)


@pytest.mark.parametrize("seed, sample_rows", [(1, 1000), (2, 2), (3, 1)])
def test_equals_a_plain_search(spark, monkeypatch, seed, sample_rows):
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", sample_rows)
    pick = random.Random(seed)
    rows = []
    for _ in range(60):
        a, b = pick.choice([None, 1, 2, 3]), pick.choice([math.nan, 0.0, -0.0, None, 2.5])
        rows.append((a, b, None if a is None else "xyx"[a - 1], pick.randrange(12), seed if seed > 1 else None))
    found = dependencies.column_dependencies(
        spark.createDataFrame(rows * 2, "a int, b double, c string, d bigint, e int"), COLUMNS).collect()
    key = lambda r: (r[0], r[1], r[2] or "")
    assert sorted(map(tuple, found), key=key) == sorted(plain_findings(rows, 3), key=key)


@pytest.mark.parametrize("part_rows", [2, 12])
def test_equals_a_plain_search_in_many_parts(spark, monkeypatch, part_rows):
    """Rows of frequent values and of rare ones take different ways."""
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", 1)
    monkeypatch.setattr(dependencies, "FREQUENCY_ROWS", 40)
    monkeypatch.setattr(dependencies, "PART_ROWS", part_rows)
    pick = random.Random(part_rows)
    rows = [(n // 2, pick.choice([0.5, 0.5, 2.5, None]), pick.choice("xy"), n % 40, n // 2 % 3) for n in range(60)]
    found = dependencies.column_dependencies(
        spark.createDataFrame(rows, "a int, b double, c string, d bigint, e int"), COLUMNS, largest=2).collect()
    key = lambda r: (r[0], r[1], r[2] or "")
    assert sorted(map(tuple, found), key=key) == sorted(plain_findings(rows, 2), key=key)


def test_one_row_or_none(spark):
    rows = spark.createDataFrame([(1, "x")] * 3, "a int, b string")
    for frame in (rows, rows.limit(0)):
        assert [tuple(r) for r in dependencies.column_dependencies(frame, ["a", "b"]).collect()] == [("key", [], None)]
