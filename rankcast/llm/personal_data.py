"""Personal data in texts: exact patterns, and a skip-chain conditional random field that adds what they miss.

Patterns find e-mail and IP addresses, card numbers and phone numbers. Parts of
a text that look like such data, but match no pattern, may still repeat a found
value in another form. Every such part is a node of a conditional random field
over the document. Neighbouring nodes share a potential, and so do distant
nodes with the same ending digits or the same letters; loopy message passing
then settles one label for all of them. The potentials are learned piece by
piece from documents that the patterns have labelled; a part that repeats a found
value counts there as what it repeats.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
SAMPLE = 5000
CERTAIN = 0.95
ROUNDS = 10
#: Labelled pairs that every skip potential starts from, as if these had been seen to agree.
PRIOR_AGREEMENT = 5.0

# The optional ends make each run of characters one step, so that long runs without a match stay linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# An address is tried only from the start of its word, so that long words without one stay linear too.
CANDIDATE = re.compile(r"(?<![^\s@])[^\s@]+@[^\s@]+|[+(]?[0-9](?:[\x20().+-]{0,2}[0-9])+")
HINT = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """(label, start, end) of everything that a pattern finds, by kind and start."""
    if not HINT.search(text):
        return []
    found = [(1, m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    found += [(2, m.start(), m.end()) for m in IP.finditer(text) if m[1] and all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((3, m.start(), m.end()))
    return found + [(4, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


def shape(text: str) -> str:
    """What a candidate looks like: runs of letters as "a", runs of digits as their length."""
    return re.sub(r"[0-9]+", lambda m: f"<{len(m[0])}>", re.sub(r"[^\W\d_]+", "a", text))[:60]


def likeness(text: str) -> str:
    """Equal for values that may be the same thing written differently."""
    digits = digits_of(text)
    return re.sub(r"\W+", "", text.lower()) if "@" in text or len(digits) < 7 else digits[-10:]


def refuted(text: str) -> bool:
    """Whether a candidate has the full form of a card number or address, but failed its check."""
    return bool(16 <= len(digits_of(text)) <= 19 and CARD.fullmatch(text)) or bool((m := IP.fullmatch(text)) and m[1])


@dataclass
class Nodes:
    """A document's candidates: spans, labels by pattern (0: none), whether the label is open, labels to learn from, and the pairs that share a potential."""

    spans: list[tuple[int, int]]
    labels: list[int]
    undecided: list[bool]
    taught: list[int]
    shapes: list[str]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]

    @staticmethod
    def of(text: str, base: list[Span]) -> Nodes:
        spans = [m.span() for m in CANDIDATE.finditer(text)] if HINT.search(text) else []
        ordered = sorted((start, end, label) for label, start, end in base)
        labels, at = [], 0
        for start, end in spans:
            while at < len(ordered) and ordered[at][1] <= start:
                at += 1
            labels.append(ordered[at][2] if at < len(ordered) and ordered[at][0] < end else 0)
        values = [text[a:b] for a, b in spans]
        alike = [likeness(v) for v in values]
        last: dict[str, int] = {}
        skip = []
        for i, value in enumerate(alike):
            if value in last:
                skip.append((last[value], i))
            last[value] = i
        chain = [(i, i + 1) for i in range(len(spans) - 1)]
        undecided = [not label and not refuted(value) for label, value in zip(labels, values, strict=True)]
        known = {v: label for v, label in zip(alike, labels, strict=True) if label and LABELS[label] != "ip"}  # an IP address is none without its dots
        taught = [known.get(v, 0) if free else label for v, label, free in zip(alike, labels, undecided, strict=True)]
        return Nodes(spans, labels, undecided, taught, [shape(v) for v in values], chain, skip)


@dataclass(frozen=True)
class FieldModel:
    """Log potentials: labels by shape, neighbouring labels, and labels of like values."""

    shapes: dict[str, np.ndarray]
    unseen: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @staticmethod
    def fit(counts: Counter[tuple[str, str, int, int]]) -> FieldModel:
        """Each factor alone, from counts of (factor, shape, label, label)."""
        n = len(LABELS)
        overall, by_shape = np.ones(n), {}
        pairs = {"chain": np.ones((n, n)), "skip": np.ones((n, n)) + PRIOR_AGREEMENT * np.eye(n)}
        for (factor, key, a, b), number in counts.items():
            if factor == "shape":
                by_shape.setdefault(key, np.zeros(n))[a] += number
                overall[a] += number
            else:
                pairs[factor][a, b] += number
                pairs[factor][b, a] += number
        prior = overall / overall.sum()
        together = {k: np.log(t / t.sum() / np.outer(t.sum(1), t.sum(0)) * t.sum() ** 2) for k, t in pairs.items()}
        return FieldModel({k: np.log((c + prior) / (c.sum() + 1)) for k, c in by_shape.items()}, np.log(prior), together["chain"], together["skip"])

    def beliefs(self, nodes: Nodes) -> np.ndarray:
        """Each node's label probabilities after ``ROUNDS`` of messages; decided labels are fixed."""
        own = np.array([self.shapes.get(s, self.unseen) for s in nodes.shapes])
        for i, label in enumerate(nodes.labels):
            if not nodes.undecided[i]:
                own[i] = np.where(np.arange(len(LABELS)) == label, 0.0, -50.0)
        edges = [*nodes.chain, *nodes.skip]
        if edges:
            potentials = np.array([self.chain] * len(nodes.chain) + [self.skip] * len(nodes.skip))
            source, target = np.array([*edges, *((b, a) for a, b in edges)]).T
            potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(edges))
            messages = np.zeros((len(source), len(LABELS)))
            for _ in range(ROUNDS):
                total = own.copy()
                np.add.at(total, target, messages)
                new = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + potentials, axis=1)
                messages = 0.5 * messages + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
            own = own.copy()
            np.add.at(own, target, messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))

    def added(self, text: str, base: list[Span]) -> list[Span]:
        """Spans beyond the patterns' that the field is certain of."""
        nodes = Nodes.of(text, base)
        if not any(nodes.undecided):
            return []
        sure = self.beliefs(nodes)
        best = sure.argmax(axis=1)
        return [(int(best[i]), *nodes.spans[i]) for i, free in enumerate(nodes.undecided) if free and best[i] and sure[i, best[i]] >= CERTAIN]


def train(docs: DataFrame, sample: int = SAMPLE) -> FieldModel:
    """Learn the potentials from about ``sample`` documents, chosen by a hash of the id."""
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select(F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, int, int]] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                nodes = Nodes.of(text or "", pattern_spans(text or ""))
                counts.update(("shape", s, label, 0) for s, label in zip(nodes.shapes, nodes.taught, strict=True))
                for factor in ("chain", "skip"):
                    counts.update((factor, "", nodes.taught[a], nodes.taught[b]) for a, b in getattr(nodes, factor))
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((*k, n) for k, n in counts.items()), strict=True)], ["factor", "shape", "a", "b", "n"])

    rows = chosen.mapInArrow(count, "factor string, shape string, a long, b long, n long").groupBy("factor", "shape", "a", "b").agg(F.sum("n").alias("n"))
    return FieldModel.fit(Counter({(r.factor, r["shape"], r.a, r.b): r.n for r in rows.collect()}))


def find_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """(doc_id, base, spans) for every row: spans of (kind, start, end) in code points, end exclusive.

    ``base`` are the patterns' spans; ``spans`` are those and what the field
    adds, both by kind and start. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"kind": LABELS[k], "start": a, "end": b} for k, a, b in spans]
        for part in ta.slices(batches):
            base = [pattern_spans(t) if t else [] for t in part.column("text").to_pylist()]
            every = [sorted([*b, *shared.value.added(t or "", b)]) for t, b in zip(part.column("text").to_pylist(), base, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(list(map(named, x)), spans_type) for x in (base, every))], ["doc_id", "base", "spans"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, base {kind}, spans {kind}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans count as one."""
    out, at = [], 0
    for start, end, label in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"<{LABELS[label]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            texts = []
            for text in part.column("text").to_pylist():
                base = pattern_spans(text or "")
                spans = [*base, *shared.value.added(text or "", base)]
                texts.append(masked(text, spans) if spans else text)
            yield part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), pa.array(texts, part.schema.field("text").type))

    return docs.mapInArrow(mask, docs.schema)
