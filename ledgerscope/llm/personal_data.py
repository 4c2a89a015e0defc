"""Personal data: fixed formats, and candidates that boosted trees accept.

E-mail addresses, IP addresses, card numbers and international phone numbers have fixed
formats. Looser generators propose overlapping candidates: local phone numbers, e-mail
addresses written out with "at" and "dot", bank account numbers. Gradient-boosted trees score
them by format and context. The trees learn from the fixed formats, as examples of personal
data, against other tokens with digits, and their threshold is calibrated on held-out rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_slices, stored
from ledgerscope.llm.spans import Span, digest, outside
from ledgerscope.llm.words import slices
from ledgerscope.session import ship_code

KINDS = ("email", "ip", "card", "phone", "likely")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Texts without a match hold neither personal data nor candidates.
_ANY = r"[0-9@]|(?i:\bat\b.{1,40}\bdot\b)"

GENERATORS = (
    re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
    re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    re.compile(r"(?<![\w.])[\w.]+ ?[(\[]? ?(?:at|AT) ?[)\]]? ?[\w-]{1,63} ?[(\[]? ?(?:dot|DOT) ?[)\]]? ?[a-z]{2,6}\b"),
)
#: Other tokens with a digit, the examples of what is not personal data.
_OTHER = re.compile(r"(?<!\S)\S*[0-9]\S*(?!\S)")
_HINTS = re.compile(r"mail|phone|tel|call|contact|mobile|fax|account|iban|card|ssn|reach|address", re.IGNORECASE)
FEATURES = ("length", "digits", "letters", "separators", "dots", "at", "groups", "longest group", "hint before", "colon before", "capitals")

#: Different examples that a task counts before it passes them on.
MOST_COUNTED = 100_000

_CANDIDATES = "array<struct<start: int, end: int, features: array<double>>>"


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        m = _DOMAIN.match(text, at + 1) if start < at else None
        free = m.end() if m else at + 1
        if m:
            found.append((start, free))
        at = text.find("@", free)
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_formats(text: str) -> list[Span]:
    found = [Span(a, 0, b) for a, b in _emails(text)]
    found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [Span(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return found + [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]


def features(text: str, start: int, end: int) -> list[float]:
    """FEATURES of the candidate text[start:end]."""
    own, before = text[start:end], text[max(0, start - 30) : start]
    groups = re.findall(r"[0-9]+", own)
    return [
        float(x)
        for x in (
            len(own), sum(map(len, groups)), sum(c.isalpha() for c in own), sum(c in " ()-" for c in own), own.count("."), "@" in own or " at" in own.lower(),
            len(groups), max(map(len, groups), default=0), bool(_HINTS.search(before)), before.rstrip()[-1:] == ":", sum(c.isupper() for c in own),
        )
    ]


def candidates(text: str, fixed: list[Span]) -> list[Span]:
    """Proposed spans outside the fixed formats."""
    return outside([Span(m.start(), 4, m.end()) for g in GENERATORS for m in g.finditer(text)], fixed)


def labelled(text: str) -> list[tuple[int, Span]]:
    """Examples: the fixed formats (1), and other tokens with digits (0) that are no candidates."""
    fixed = fixed_formats(text)
    known = fixed + candidates(text, fixed)
    return [(1, s) for s in fixed] + [(0, s) for s in outside([Span(m.start(), 4, m.end()) for m in _OTHER.finditer(text)], known)]


def _likely(batch: pa.RecordBatch) -> list[str]:
    """The texts, empty where they hold neither personal data nor candidates."""
    likely = pc.match_substring_regex(batch["text"], _ANY).to_pylist()
    return [t.as_py() if look else "" for t, look in zip(batch["text"], likely, strict=True)]


def _scan(docs: DataFrame) -> DataFrame:
    item = pa.struct({"start": pa.int32(), "end": pa.int32(), "features": pa.list_(pa.float64())})
    place = pa.struct({"start": pa.int32(), "rank": pa.int32(), "end": pa.int32()})

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _likely(batch)
        proposed = lambda t, f: [{"start": s.start, "end": s.end, "features": features(t, s.start, s.end)} for s in candidates(t, f)]
        fixed = [fixed_formats(t) for t in texts]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "base_sha256": [digest(f, KINDS) for f in fixed],
            "fixed": pa.array([[s._asdict() for s in sorted(f)] for f in fixed], pa.list_(place)),
            "candidates": pa.array([proposed(t, f) if t else [] for t, f in zip(texts, fixed, strict=True)], pa.list_(item)),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, base_sha256 string, fixed array<struct<start: int, rank: int, end: int>>, candidates {_CANDIDATES}"
    return map_slices(docs.select("doc_id", "text"), rows, schema)


def _tree_score(node, values: Column) -> Column:
    """A fitted tree as a column expression over the array of features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    goes_left = values[split.featureIndex()] <= F.lit(float(split.threshold()))
    return F.when(goes_left, _tree_score(node.leftChild(), values)).otherwise(_tree_score(node.rightChild(), values))


def score(model: GBTClassificationModel, values: Column) -> Column:
    """The trees' weighted sum; the chance of personal data grows with it."""
    return reduce(Column.__add__, [_tree_score(t._java_obj.rootNode(), values) * F.lit(w) for t, w in zip(model.trees, model.treeWeights, strict=True)])


def examples(docs: DataFrame) -> DataFrame:
    """All examples of docs, equal ones counted: label, held, features, and weight, their number.

    The examples of about every fourth document are held out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[int, bool, tuple[float, ...]]] = Counter()

        def counted() -> pa.RecordBatch:
            labels, held, values = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((labels, held, values, found.values()), schema.types, strict=True)], schema=schema)

        for part in (part for batch in batches for part in slices(batch, "text")):
            for text, held in zip(_likely(part), part["held"].to_pylist(), strict=True):
                found.update((label, held, tuple(features(text, s.start, s.end))) for label, s in (labelled(text) if text else []))
            if len(found) >= MOST_COUNTED:
                yield counted()
                found.clear()
        yield counted()

    schema = pa.schema([("label", pa.float64()), ("held", pa.bool_()), ("features", pa.list_(pa.float64())), ("weight", pa.float64())])
    ship_code(docs.sparkSession)
    return (
        docs.select("text", (F.pmod(F.xxhash64("doc_id", "text"), F.lit(4)) == 0).alias("held"))
        .mapInArrow(run, "label double, held boolean, features array<double>, weight double")
        .groupBy("label", "held", "features").agg(F.sum("weight").alias("weight"))
    )


def fit(docs: DataFrame, precision: float = 0.99) -> tuple[GBTClassificationModel, float] | None:
    """Trees and their threshold, or None if docs lack examples of either kind.

    The trees learn from all examples of docs but those held out. The threshold is the least score
    from which on the held-out examples have the given precision.
    """
    known = stored(examples(docs).select("label", "held", "weight", array_to_vector("features").alias("features")))
    sizes = {(r["held"], r["label"]): r["count"] for r in known.groupBy("held", "label").count().collect()}
    if len({label for _, label in sizes}) < 2:
        return None

    def part(held: bool) -> DataFrame:
        """The examples held out or not; all of them where either kind is missing there."""
        return known.where(F.col("held") == held) if {(held, 0.0), (held, 1.0)} <= sizes.keys() else known

    bins = max(32, isqrt(sum(sizes.values())) + 1)  # the trees look for splits in as many rows as the square of their bins
    model = GBTClassifier(maxIter=10, maxDepth=3, maxBins=bins, seed=1, weightCol="weight").fit(part(False))
    scored = part(True).select("label", "weight", score(model, vector_to_array("features")).alias("score"))
    reached = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("score")).collect()  # a row for each combination of leaves
    right = total = 0
    threshold = None
    for row in reached:
        right, total = right + row["right"], total + row["n"]
        if right >= precision * total:
            threshold = row["score"]
    return None if threshold is None else (model, threshold)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of docs (doc_id, text): counts per fixed format, the digest
    of those spans and all spans, those that the trees accept included.

    A null or empty text has none. Repeated rows are scanned each by itself, and other columns
    are ignored.
    """
    fitted = fit(docs)
    found = _scan(docs)
    spans = F.col("fixed")
    if fitted:
        model, threshold = fitted
        accepted = F.filter("candidates", lambda c: score(model, c["features"]) >= F.lit(threshold))
        likely = F.transform(accepted, lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("likely")).alias("rank"), c["end"].alias("end")))
        spans = F.array_sort(F.array_distinct(F.concat(spans, likely)))
    names = F.array(*map(F.lit, KINDS))
    count = lambda rank: F.size(F.filter("fixed", lambda s: s["rank"] == F.lit(rank))).cast("long")
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:4])),
        "base_sha256",
        F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",").alias("spans"),
    )
