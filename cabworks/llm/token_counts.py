"""Token counts from a tokenizer compiled to a counting transducer.

Byte-pair merging looks at a whole text, yet its result can be built from left to
right: the last token of a prefix's encoding is the one vocabulary entry ending
there that stays apart from the token before it. So the tokens ending at the last
few positions are all the state there is. Each transition reads a character and
carries the number of tokens emitted so far. Which pairs of tokens stay apart is
worked out once for each pair and kept as the compiled table.

No token spans the end of a word and the next space. There the transducer is back
in its start state whatever came before, so the state map of a chunk between two
such points is constant, and a text's count is the running sum over its chunks.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]*")
#: Chunks and pairs a worker remembers; frequent ones come early. Others are worked out again.
MEMORY = 500_000


@dataclass
class CountingTransducer:
    """Counts tokens of a byte-pair vocabulary with scores (higher merges first)."""

    scores: dict[str, float]
    apart: dict[tuple[str, str], bool] = field(default_factory=dict)
    chunks: dict[str, int] = field(default_factory=dict)

    def merged(self, text: str) -> list[str]:
        """Plain merging: join the best-scored adjacent pair, leftmost first, while there is one."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], float("-inf")), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _compile(self, left: str, right: str) -> bool:
        """Whether ``right`` stays a token of its own after ``left`` (or at the start of a chunk)."""
        known = self.merged(left + right) == ([left, right] if left else [right])
        if len(self.apart) < MEMORY:
            self.apart[left, right] = known
        return known

    def run(self, chunk: str) -> int:
        """Tokens emitted over a chunk from the start state."""
        scores, apart = self.scores, self.apart
        last, emitted = [""], [0]
        for end in range(1, len(chunk) + 1):
            start = end - 1
            piece = chunk[start]
            if piece not in scores:  # a character outside the vocabulary is spelled in bytes
                last.append(piece)
                emitted.append(emitted[start] + len(piece.encode("utf-8", "replace")))
                continue
            while True:
                if piece in scores:
                    known = apart.get((last[start], piece))
                    if self._compile(last[start], piece) if known is None else known:
                        break
                start -= 1
                piece = chunk[start:end]
            last.append(piece)
            emitted.append(emitted[start] + 1)
        return emitted[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if "  " in text or text[0] == " " or SPACE in text or "\n" in self.scores:
            chunks = _CHUNK.findall(SPACE + text.replace(" ", SPACE))
        else:  # single spaces only: each begins a chunk, and a line end is one by itself
            chunks = (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")
        counts = list(map(self.chunks.get, chunks))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    counts[i] = self.run(chunks[i])
                    if len(chunks[i]) <= 64 and len(self.chunks) < MEMORY:
                        self.chunks[chunks[i]] = counts[i]
        return sum(counts)


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece byte-pair model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


#: The transducer a worker process has compiled so far, by its broadcast vocabulary.
_compiled: dict[int, CountingTransducer] = {}


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit.

    ``model_file`` is a byte-pair sentencepiece model that keeps white space, puts a
    space before the text and spells unknown characters in bytes. Only the driver
    reads it. Counts leave out begin and end marks, and control strings inside a text
    are ordinary text. A null text is empty and has no tokens. Rows are counted one
    by one, so their ids and further columns don't matter; columns of these names are replaced.
    """
    pieces = read_vocabulary(model_file)
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)
    key = zlib.crc32(repr(sorted(pieces.items())).encode("utf-8", "replace"))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        if key not in _compiled:
            _compiled.clear()
            _compiled[key] = CountingTransducer(vocabulary.value)
        return pd.Series([_compiled[key].count(t) for t in texts], dtype="int64")

    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                                "n_tokens": tokens(F.col("text"))})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
