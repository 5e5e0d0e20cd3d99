"""Bottom-k sketches of word shingles: small fingerprints that estimate how alike texts are.

A sketch holds the ``SIZE`` smallest hashes of a text's distinct shingles. The
sketch of several parts together is the smallest hashes of their sketches, so
sketches merge without the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta
from rankcast.llm.chunks import text_bytes

SIZE = 128
SHINGLE_WORDS = 5
RANGE_BYTES = 2 << 20


def sketches(texts: pa.Array, size: int = SIZE, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's smallest distinct shingle hashes in ascending order; a null or blank text has none."""
    data, at = ta.utf8(texts)
    hashes, counts = ta.distinct_sorted(*ta.shingles(*ta.word_hashes(data, at), words))
    starts = np.cumsum(counts) - counts
    return [hashes[a : a + min(n, size)] for a, n in zip(starts, counts, strict=True)]


def merged(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of both parts together."""
    return np.union1d(a, b)[:size]


def distinct_shingles(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * 2.0**64 / float(sketch[-1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of all shingles of both that both have; two empty texts are alike."""
    union = merged(a, b, size)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size) / distinct_shingles(a, size))


def as_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of another one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last third taken from the next document.

    The next document has the next smaller id; after the smallest comes the
    largest. Documents are dealt into ranges of ids, and each range also gets
    the largest document of the range below. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (resemblance to the edited text and to the next one), and
    ``n_shingles`` and ``next_containment`` as the sketches estimate them. A
    null text is empty; rows with a null id are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    ranges = max(1, text_bytes(rows) // RANGE_BYTES)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(np.array(rows.approxQuantile("doc_id", shares, 0.1 / ranges) if shares else [], np.float64).astype(np.int64))

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = np.sort(batch.column("doc_id").to_numpy())
                place = np.searchsorted(bounds, ids)
                last = np.flatnonzero(np.concatenate([place[1:] != place[:-1], [True]]))
                yield pa.RecordBatch.from_arrays([pa.array(place[last]), pa.array(ids[last])], ["place", "doc_id"])

    heads = sorted(tuple(r) for r in rows.select("doc_id").mapInArrow(largest, "place long, doc_id long").groupBy("place").agg(F.max("doc_id")).collect())
    above = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            ids = part.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(bounds, ids)), pa.array(np.zeros(len(ids), bool)), *part.columns], ["place", "extra", "doc_id", "text"])
            also = [i for i, doc_id in enumerate(ids.tolist()) if doc_id in above]
            if also:
                extra = part.take(pa.array(also))
                yield pa.RecordBatch.from_arrays([pa.array([above[ids[i]] for i in also]), pa.array([True] * len(also)), *extra.columns], ["place", "extra", "doc_id", "text"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("extra", "ascending"), ("doc_id", "descending"), ("text", "ascending")]).combine_chunks()
        own = len(group) - int(np.count_nonzero(group.column("extra").to_numpy(zero_copy_only=False)))
        group = group.slice(0, own + 1)
        out = []
        for start in range(0, own, 200):
            part = group.slice(start, min(200, own - start) + 1)
            texts = [t or "" for t in part.column("text").to_pylist()]
            changed = [edited(t, following) for t, following in zip(texts, texts[1:], strict=False)]
            plain, new = sketches(pa.array(texts, pa.large_string())), sketches(pa.array(changed, pa.large_string()))
            out += [
                (doc_id, len(text), hashlib.sha256(change.encode()).hexdigest(), as_text(a), as_text(b), resemblance(a, b), resemblance(a, c), distinct_shingles(a), containment(a, c))
                for doc_id, text, change, a, b, c in zip(part.column("doc_id").to_pylist(), texts, changed, plain, new, plain[1:], strict=False)
            ]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_shingles", "next_containment"]
        return pa.table(dict(zip(names, zip(*out, strict=True), strict=True)))

    dealt = rows.mapInArrow(deal, "place long, extra boolean, doc_id long, text string").groupBy("place")
    return dealt.applyInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_shingles double, next_containment double",
    )
