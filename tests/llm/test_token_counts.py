import os
import random

import pytest

from cabworks.llm.token_counts import CountingTransducer, count_tokens, read_vocabulary
from tests.llm.helpers import documents

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_match_the_tokenizer(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    compiled = CountingTransducer(read_vocabulary(model_file))
    rng = random.Random(1)
    parts = ["a", "th", "ing", " ", "  ", "\n", "▁", "é", "日", "\U0001F600", "\t", "1", "23", ".", "</s>", "<s>", "\x00", "<0x0A>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [" " * 500, "a" * 3000, "\n" * 50, "x" * 70 + " " * 33 + "y"]
    assert [compiled.count(t) for t in texts] == [len(x) for x in library.encode(texts)]


def test_tables(spark, sf_small, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for r in count_tokens(docs, model_file).collect():
        n = len(library.encode(r.text or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 4096)


def test_odd_rows(spark, model_file):
    docs = documents(spark, [None, "", (None, "a")])
    assert [(r.n_bytes, r.n_tokens) for r in count_tokens(docs, model_file).orderBy("n_bytes").collect()] == [(0, 0), (0, 0), (1, 1)]
    assert count_tokens(docs.limit(0), model_file).count() == 0
