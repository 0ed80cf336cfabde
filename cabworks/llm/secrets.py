"""Secret scan: credential patterns, and weaker parts linked by where they stand.

Certain patterns are reported wherever they match. A weaker part (an account
name, an endpoint, an unlabelled random string) is a secret only beside the
parts that complete it, so it is reported when a complementary part lies within
``reach`` code points of it in the same document. A part never completes one that it
overlaps, such as an address whose own path looks like a random string.

All work is done by built-in functions. A document is cut by each pattern into
matches and the gaps between them; only these lengths are shuffled, never texts.
Window functions over a document's parts then turn lengths into positions and
find each part's nearest complement on either side. That is the interval join of
identifiers, secrets and endpoints without forming their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """A pattern, the role its matches play and the length a match must have."""

    kind: str
    pattern: str
    role: str
    min_length: int = 0
    value_group: int = 0
    needs: tuple[str, ...] = ()
    hint: str = ""


#: Base kinds first; a part with ``needs`` is reported only near one of those roles.
#: ``hint`` is a string every match contains, tested before the pattern is run.
PARTS = (
    Part("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", min_length=6, value_group=2),
    Part("access", r"AKIA[A-Z0-9]+", "identifier", min_length=20, hint="AKIA"),
    Part("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", "secret"),
    Part("account", r"""\b(?i:user(?:name)?|login|client_?id|account)["']?\x20?[:=]\x20?["']?[A-Za-z0-9@._-]{3,64}""",
         "identifier", needs=("secret",)),
    Part("blob", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{32,}+={0,2}",
         "secret", needs=("identifier",)),
    Part("endpoint", r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", "endpoint", needs=("secret",), hint="://"),
)
BASE_KINDS = ("assign", "access", "hex")


def _pieces(text: Column, part: Part, order: int) -> Column:
    """Array of (kind, n, gap before the match, match length, long enough)."""
    pattern = F.lit(part.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    if part.hint:
        found = F.when(text.contains(part.hint), found).otherwise(F.array().cast("array<string>"))
    gaps = F.when(F.size(found) > 0, F.split(text, part.pattern, -1))
    value = ((lambda m: F.regexp_extract(m, part.pattern, part.value_group))
             if part.value_group else (lambda m: m))
    return F.transform(found, lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("n"), F.length(F.get(gaps, i)).alias("gap"),
        F.length(m).alias("length"), (F.length(value(m)) >= part.min_length).alias("valid")))


def _text_of(spans: Column, kinds: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _near(spans: DataFrame, handle: list[str], kinds: list[int], counted: Column, reach: int, name: str) -> DataFrame:
    """Adds, for each kind, whether a counted span of it lies within reach: before or after, not over, each span.

    Spans of one kind don't overlap. So of those that begin before a span only the last
    can reach into it, and then the one before that is the nearest; likewise behind it.
    """
    of_kind = Window.partitionBy(*handle, "kind", "_counts").orderBy("start")
    to_here = lambda *order: Window.partitionBy(*handle).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = (spans.withColumn("_counts", F.col("kind").isin(kinds) & counted)
             .withColumns({"_before": F.lag("end").over(of_kind), "_after": F.lead("start").over(of_kind)}))
    for kind in kinds:
        this = F.col("_counts") & (F.col("kind") == kind)
        ahead = F.last(F.when(this, F.struct("end", "_before")), True).over(to_here("start", "end", "kind"))
        behind = F.last(F.when(this, F.struct("start", "_after")), True).over(to_here(F.desc("end"), F.desc("start"), "kind"))
        spans = spans.withColumns({"_ahead": ahead, "_behind": behind})
        left = F.when(F.col("_ahead.end") <= F.col("start"), F.col("_ahead.end")).otherwise(F.col("_ahead._before"))
        right = F.when(F.col("_behind.start") >= F.col("end"), F.col("_behind.start")).otherwise(F.col("_behind._after"))
        spans = spans.withColumn(f"{name}_{kind}", F.coalesce(F.col("start") - left <= reach, F.lit(False))
                                 | F.coalesce(right - F.col("end") <= reach, F.lit(False)))
    return spans


def _linked(spans: DataFrame, handle: list[str], parts: tuple[Part, ...], reach: int) -> DataFrame:
    """The spans of strict parts, and those of weaker parts that others complete."""
    completes = {i: [j for j, other in enumerate(parts) if other.role in part.needs] for i, part in enumerate(parts)}
    # Two weak parts that need each other are both complete; any other weak part must be reported itself to count.
    at_once = {i: [j for j in found if not parts[j].needs or parts[i].role in parts[j].needs] for i, found in completes.items()}
    later = {i: [j for j in found if j not in at_once[i]] for i, found in completes.items()}
    reported = F.col("kind").isin([-1, *[i for i, part in enumerate(parts) if not part.needs]])
    for name, wanted in (("near", at_once), ("then", later)):
        kinds = sorted({j for found in wanted.values() for j in found})
        if kinds:
            spans = _near(spans, handle, kinds, reported if name == "then" else F.lit(True), reach, name)
            for i, found in wanted.items():
                for j in found:
                    reported = reported | ((F.col("kind") == i) & F.col(f"{name}_{j}"))
    return spans.where(reported)


def find_secrets(docs: DataFrame, parts: tuple[Part, ...] = PARTS, reach: int = 200) -> DataFrame:
    """Secret spans of every document.

    Returns one row for each row of ``docs``: doc_id, the number of spans of each
    base kind, ``base_sha256`` (digest of the base spans) and ``spans`` (all
    spans as kind:start:end in code points, end exclusive, by start and then by
    the order of ``parts``).

    A null or empty text has no spans. A null or repeated doc_id is an ordinary
    row; repeated rows give repeated results. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    handle = ["doc_id", "_text"]
    marker = F.array(F.struct(F.lit(-1).alias("kind"), F.lit(0).alias("n"), F.lit(0).alias("gap"),
                              F.lit(0).alias("length"), F.lit(True).alias("valid")))
    cut = docs.select("doc_id", F.xxhash64(text).alias("_text"), F.explode(F.concat(
        marker, *[_pieces(text, p, i) for i, p in enumerate(parts)])).alias("p")).select(*handle, "p.*")

    in_kind = Window.partitionBy(*handle, "kind", "n").orderBy("n")
    one_each = (cut.repartition(*handle).withColumn("_copy", F.row_number().over(in_kind)))
    so_far = Window.partitionBy(*handle, "kind", "_copy").orderBy("n").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (one_each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
              .withColumn("start", F.col("end") - F.col("length")).where("valid"))

    placed = placed.where("_copy = 1 OR kind = -1")
    span = F.struct("start", "kind", "end")
    base = [i for i, p in enumerate(parts) if not p.needs]
    found = (_linked(placed, handle, parts, reach).groupBy(*handle).agg(
        F.count_if(F.col("kind") == -1).alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("kind") >= 0, span))).alias("found")))
    kinds = F.array(*[F.lit(p.kind) for p in parts])
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    is_base = lambda s: s["kind"].isin(base)
    return (found.select(
        "doc_id", "copies",
        *[number(i).alias(f"n_{parts[i].kind}") for i in base],
        F.sha2(_text_of(F.filter("found", is_base), kinds), 256).alias("base_sha256"),
        _text_of(F.col("found"), kinds).alias("spans"))
        .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies"))
