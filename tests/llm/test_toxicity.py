import random

from pyspark.sql import functions as F

from cabworks.llm.toxicity import REACH, Grammar, compose, learn_grammar, near, rest, score_toxicity
from tests.llm.helpers import documents

# Insults in these tests are made up for them.


def test_clauses_are_labelled():
    kinds = lambda text: [k for k, _ in Grammar().matches(text)]
    assert kinds("You are an idiot. The idiot there") == ["insult", "alone"]
    assert kinds("idiot, moron, you") == ["insult", "insult"]
    assert kinds("he is not stupid") == ["denied"]
    assert kinds("she said that they are scum; scum") == ["reported", "alone"]
    assert kinds("I will kill you! They kill time. You will kill. He beat them") == ["threat", "alone", "alone", "alone"]
    assert kinds("plain words only") == [] == kinds(None)


def test_labels_match_a_plain_reading():
    """An insult is said to someone if steps over insults, each within reach, lead to a target."""
    said = {"insult": "idiot", "target": "you", "negation": "not", "report": "said", "other": "tree"}
    rng = random.Random(3)
    for _ in range(2000):
        clause = rng.choices(list(said), (4, 2, 1, 0.3, 8), k=rng.randrange(1, 14))

        def reaches(i, way):
            near = range(i + way, i + way * REACH, way)
            near = [j for j in near if 0 <= j < len(clause)]
            return any(clause[j] == "target" or clause[j] == "insult" and reaches(j, way) for j in near)

        expected = ["reported" if "report" in clause else "denied" if "negation" in clause[max(i - REACH + 1, 0):i]
                    else "insult" if reaches(i, 1) or reaches(i, -1) else "alone"
                    for i, kind in enumerate(clause) if kind == "insult"]
        assert [k for k, _ in Grammar().matches(" ".join(said[k] for k in clause))] == expected, clause


def test_a_lone_word_scores_below_a_clause():
    alone, said, threat, denied = Grammar().score(["the idiot went", "you are an idiot", "I will kill you", "he is not an idiot"])
    assert denied < alone < 0.5 * said and alone < 0.5 < threat


def test_composition_runs_all_machines():
    step, state = compose(near("a"), rest("b")), (0, 0)
    for kind, expected in [("b", (0, 1)), ("a", (REACH, 1)), ("other", (REACH - 1, 1)), ("a", (REACH, 1))]:
        state = step(state, kind)
        assert state == expected


def test_held_out_accuracy(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    grammar = learn_grammar(docs.where(part != 1), labels.where(part != 1))
    scored = score_toxicity(docs.where(part == 1), grammar).join(labels.select("doc_id", "toxic"), "doc_id").collect()
    flagged = [r for r in scored if r.predicted]
    assert sum(r.toxic for r in flagged) >= 0.9 * len(flagged)
    assert len(flagged) >= 0.6 * sum(r.toxic for r in scored)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", (None, "you idiot, you pathetic loser"), "fine " * 50_000])
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for table in (labels, labels.limit(0)):
        rows = score_toxicity(docs, learn_grammar(docs, table)).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert {r.text: r.predicted for r in rows}["you idiot, you pathetic loser"] == 1 and sum(r.predicted for r in rows) == 1
    assert score_toxicity(docs.limit(0), Grammar()).count() == 0
