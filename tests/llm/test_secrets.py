import random
import re

from cabworks.llm.secrets import PARTS, find_secrets
from tests.llm.helpers import base_digest, documents

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# All credentials below are made up for these tests.
KEY = "AKIA" + "ABCDEFGH01234567"
HEX = "0123456789abcdef" * 2
BLOB = "Zm9vYmFyQmF6MTIzNDU2Nzg5MDEyMzQ1Njc4OTA"


def plain_base_spans(text):
    """The base kinds, found by a plain scan for each."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


ODD = [None, "", " ", "\U0001F600 é token: abcdef", f"x {KEY} y {HEX}", "secret=token : abcdefgh", "PassWord = '' password='short' ",
       'api_key":"aaaaaaaaaa" apikey=b.c-d_e=', KEY[:19], HEX[:23] + " " + HEX[:24] + HEX[:23], "token==abcde token===abcdef",
       "secret" + " " * 300, "word " * 3000 + f"token={HEX}", f"token={HEX}" * 40, "ſecret=abcdefgh secret\n=abcdefgh"]


def test_base_spans_match_a_plain_scan(spark):
    rows = {r.doc_id: r for r in find_secrets(documents(spark, ODD)).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        spans = plain_base_spans(text)
        assert rows[i].base_sha256 == base_digest(spans), text
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [
            sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")]
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(rows[i].spans.split(","))


def test_base_spans_of_the_tables(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = {r.doc_id: r.base_sha256 for r in find_secrets(docs).collect()}
    assert found == {r.doc_id: base_digest(plain_base_spans(r.text)) for r in docs.collect()}


def test_weak_parts_need_their_complement(spark):
    near, far = "user=deploy " + BLOB, "user=deploy " + "x " * 300 + BLOB
    texts = [near, far, BLOB, "user=deploy", f"db://host/x {HEX}", "db://host/x", "db://host/x " + "x " * 300 + HEX,
             f"{BLOB} " + "x " * 60 + KEY]
    spans = [r.spans for r in find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    kinds = [[s.split(":")[0] for s in x.split(",") if s] for x in spans]
    assert kinds == [["account", "blob"], [], [], [], ["endpoint", "hex"], [], ["hex"], ["blob", "access"]]


def test_repeated_rows_and_odd_columns(spark):
    docs = documents(spark, [(1, f"a {KEY}"), (1, f"a {KEY}"), (1, "b"), (None, f"a {KEY}")]).toDF(
        "doc_id", "text", "kind", "start", "end")
    rows = find_secrets(docs).collect()
    assert sorted((r.doc_id or 0, r.n_access, r.spans) for r in rows) == [
        (0, 1, "access:2:22"), (1, 0, ""), (1, 1, "access:2:22"), (1, 1, "access:2:22")]
    assert find_secrets(docs.limit(0)).count() == 0


def test_a_part_does_not_complete_itself(spark):
    address = "https://docs.example.org/Guides/2024/Release/Notes/Archive/Part1"
    texts = [address, f"login={BLOB}", f"{address} user=deploy", f"{address} login={BLOB} {BLOB}", f"{BLOB} db://host/x"]
    spans = [r.spans for r in find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [[s.split(":")[0] for s in x.split(",") if s] for x in spans] == [
        [], [], ["blob", "account"], ["endpoint", "blob", "account", "blob"], []]


def plain_links(text, reach):
    """All spans, and of the weak ones those completed by another, by comparing every pair."""
    found = []
    for kind, part in enumerate(PARTS):
        for m in re.finditer(part.pattern, text):
            if len(m[part.value_group]) >= part.min_length:
                found.append((m.start(), kind, m.end()))
    beside = lambda a, b: 0 <= b[0] - a[2] <= reach or 0 <= a[0] - b[2] <= reach
    strict = {s for s in found if not PARTS[s[1]].needs}
    completes = lambda a, b: PARTS[b[1]].role in PARTS[a[1]].needs and beside(a, b)
    kept = strict | {a for a in found for b in found if completes(a, b) and (b in strict or completes(b, a))}
    kept |= {a for a in found for b in kept if completes(a, b)}
    return ",".join(f"{PARTS[k].kind}:{a}:{b}" for a, k, b in sorted(kept))


def test_links_equal_a_search_over_all_pairs(spark):
    rng = random.Random(3)
    pieces = [KEY, HEX, BLOB, "user=deploy", f"login={BLOB}", f"token={BLOB}", "db://host/x", f"https://a.example/{BLOB}", "word", "word"]
    texts = [" ".join(rng.choice(pieces) + "." * rng.randint(0, 9) for _ in range(rng.randint(1, 9))) for _ in range(400)]
    found = {r.doc_id: r.spans for r in find_secrets(documents(spark, texts), reach=30).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain_links(text, 30), text
