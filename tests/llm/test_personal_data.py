import random
import re

import pytest

from cabworks.llm.personal_data import BASE_KINDS, base_spans, find_personal_data, loose_spans, passes_luhn, train_field
from tests.llm.helpers import documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind in BASE_KINDS:
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_strict_patterns_match_a_plain_scan():
    rng = random.Random(5)
    parts = ["a", "@", ".", "b.c", "-", " ", "+", "1", "25", "256", "4111111111111111", "(", ")", "é", "%", "1.2.3.4", "@x.y", "0001", "٣", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert base_spans(text) == plain_spans(text), repr(text)


def test_tables(spark, sf_small):
    for r in find_personal_data(spark.read.parquet(f"{sf_small}/documents.parquet")).collect():
        assert [(s.kind, s.start, s.end) for s in r.personal if s.kind in BASE_KINDS] == plain_spans(r.text or "")


def test_loose_forms(spark):
    # Numbers and addresses made up for this test.
    texts = ["please phone (044) 555-0199 before noon", "mail dora (at) example (dot) net", "his ssn is 123-45-6789 I think",
             "in 2019 we sold 450 of 1200 items", "the 9807915762804491 word", None, "", "9 " * 60_000, (None, "a@b.cd")]
    found = {r.text: [(s.kind, (r.text or "")[s.start:s.end]) for s in r.personal]
             for r in find_personal_data(documents(spark, texts)).collect()}
    assert found[texts[0]] == [("contact", "(044) 555-0199")]
    assert found[texts[1]] == [("contact", "dora (at) example (dot) net")]
    assert found[texts[2]] == [("identity", "123-45-6789")]
    assert found[texts[3]] == found[texts[4]] == found[None] == found[""] == found[texts[7]] == []
    assert found["a@b.cd"] == [("email", "a@b.cd")]


def test_decoding_finds_the_best_path():
    from itertools import product

    field = train_field(rounds=20)
    words = ["call", "(555)", "010-7713", "in", "2004"]
    scores = field.emissions([words])[0][0]
    value = lambda path: sum(scores[t, k] for t, k in enumerate(path)) + sum(field.steps[a, b] for a, b in zip(path, path[1:]))
    best = max(product(range(3), repeat=5), key=value)
    assert value(field.decode([words, ["one"]])[0]) == pytest.approx(value(best))


def test_long_windows_are_decoded_whole():
    field = train_field()
    # Numbers made up for this test, at every place around the 64th word.
    for n in range(56, 68):
        text = "sold 9 " * (n // 2) + "and " * (n % 2) + "please phone (044) 555-0199 before noon, his ssn is 123-45-6789 I think" + " sold 9" * 40
        assert [text[a:b] for _, a, b in loose_spans([text], field)[0]] == ["(044) 555-0199", "123-45-6789"], n
    words = ("ring 555-010-2231 or 020 7946 0958 in 2004 " * 30).split()
    best, back = field.emissions([words[:2]])[0][0, 0], []
    for t in range(1, len(words)):
        before = words[max(t - 3, 0):t]
        through = best[:, None] + field.steps
        back.append(through.argmax(axis=0))
        best = through.max(axis=0) + field.emissions([[*before, *words[t:t + 2]]])[0][0, len(before)]
    path = [best.argmax()]
    for choice in reversed(back):
        path.append(choice[path[-1]])
    assert field.decode([["one"], words, ["two"]])[1].tolist() == path[::-1]


def test_long_runs_of_digits():
    texts = ["0" * 5000 + ".1.1.1", "1" * 1_000_000, "1." * 300_000, "+1" + " 2" * 300_000, "12 " * 300_000, "9" * 100_000 + "@"]
    assert [base_spans(t) for t in texts[:2]] == [[("ip", 0, 5006)], []]
    assert base_spans(texts[2]) == [("ip", i, i + 7) for i in range(0, 600_000, 8)]
    assert base_spans(texts[3]) == base_spans(texts[4]) == base_spans(texts[5]) == []
    assert len(loose_spans(texts, train_field())) == len(texts)
