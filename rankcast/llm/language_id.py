"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a logistic regression on
hashed three-byte grams tells the languages whose bit is set from the others.
A text's language is the codeword with the least loss over all bits, each bit
weighted by how well its classifier did on the training sample, so that one
wrong bit doesn't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta

FEATURES = 4096
SAMPLE = 1600
UNKNOWN = "und"

LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = [*range(0x61, 0x7B), *range(0x80, 0x100)]


def gram_features(texts: pa.Array) -> np.ndarray:
    """One row of unit length for each text: root counts of hashed three-byte grams of its lower-case letters."""
    edge = pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(edge, pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), edge, pa.scalar(" ", pa.large_string()))
    data, at = ta.utf8(padded)
    data = LETTERS[data].astype(np.uint32)
    grams = ((data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        out[i] = np.bincount(grams[a : max(a, b - 2)], minlength=FEATURES)
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages: every way to divide up to 6 languages, else random divisions."""
    if n < 2:
        return np.zeros((n, 0), np.float32)
    if n <= 6:
        columns = [[1, *(1 if (c >> i) & 1 else -1 for i in range(n - 1))] for c in range(2 ** (n - 1) - 1)]
        return np.array(columns, np.float32).T
    return np.where(np.random.default_rng(n).random((n, int(15 * np.log2(n)))) < 0.5, -1, 1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, and each bit's classifier and weight."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    @staticmethod
    def fit(features: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
        """Logistic regressions for all bits at once, by accelerated gradient descent."""
        names = sorted(set(languages))
        codes = codewords(len(names))
        target = codes[[names.index(x) for x in languages]] if names else np.zeros((0, 0), np.float32)
        x = np.hstack([features, np.ones((len(features), 1), np.float32)])
        w = previous = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
        for k in range(steps if codes.size else 0):
            ahead = w + (k / (k + 3)) * (w - previous)
            pull = target / (1 + np.exp(target * (x @ ahead)))
            previous, w = w, ahead + 2.0 * (x.T @ pull / len(x) - 1e-5 * ahead)
        right = ((x @ w) * target > 0).mean(axis=0) if codes.size else np.zeros(0)
        return LanguageModel(tuple(names), codes, w[:-1], w[-1], np.maximum(2 * right - 1, 0.01).astype(np.float32))

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's nearest codeword, its share of all likelihoods, and whether another is nearly as near."""
        margins = features @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -margins * code) * self.trust).sum(axis=1) for code in self.codes], axis=1)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        order = np.sort(likely, axis=1)
        second = order[:, -2] if likely.shape[1] > 1 else np.zeros(len(likely))
        return likely.argmax(axis=1), 1 / likely.sum(axis=1), second > 0.5


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` documents with a text and a ``lang``, as many of each language where there are enough.

    The sample is drawn by a hash of the id, so it is the same for the same rows.
    """
    labelled = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / len(counts) / n))]) if counts else None

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            rows = [row.astype(np.float16).tobytes() for row in gram_features(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    if share is None:
        return LanguageModel.fit(np.zeros((0, FEATURES), np.float32), [])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    rows = sorted((r.lang, bytes(r.features)) for r in chosen.select("text", "lang").mapInArrow(featurize, "lang string, features binary").collect())
    features = np.frombuffer(b"".join(f for _, f in rows), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel.fit(features, [lang for lang, _ in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with a score of 0, as is
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in ta.slices(batches):
            letters = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if known.languages:
                best, score, close = known.decode(gram_features(part.column("text")))
                names = np.where(letters, np.array(known.languages, object)[best], UNKNOWN)
            else:
                names, score, close = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters)), np.zeros(len(letters), bool)
            columns = [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0).astype(np.float64)), pa.array(close & letters)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, with all columns, whose text ``identify`` gives a language; every text with a letter if the model knows no language."""
    letters = docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    if not model.languages:
        return letters
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.array(shared.value.languages, object) != UNKNOWN
        for part in ta.slices(batches):
            yield part.filter(pa.array(told[shared.value.decode(gram_features(part.column("text")))[0]]))

    return letters.mapInArrow(known, letters.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
