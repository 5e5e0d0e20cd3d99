"""Importance resampling: keep the documents most like a target, drawn without replacement.

Target and raw texts each get a generative model over hashed words and word
pairs. A document's weight is the ratio of its likelihoods under both (Xie et
al., "Data Selection for Language Models via Importance Resampling", 2023).
Adding Gumbel noise to the log weights and keeping the largest is the same as
drawing documents one by one by weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta
from rankcast.llm.tables import written

BUCKETS = 1 << 14
TARGET_SAMPLE = 20_000
SHARE = 0.85


def gram_buckets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word pairs, text by text, and how many each text has."""
    data, at = ta.utf8(part.column("text"))
    words, counts = ta.word_hashes(ta.ASCII_LOWER[data], at)
    pairs = ta.mix(words * ta.GOLDEN + np.concatenate([words[1:], words[:1]]))
    last = (np.cumsum(counts) - 1)[counts > 0]
    pairs[last] = words[last]
    return (np.stack([words, pairs], axis=1).reshape(-1) % np.uint64(BUCKETS)).astype(np.int64), 2 * counts


def log_ratios(docs: DataFrame, target_ids: list[int]) -> np.ndarray:
    """For each bucket, the log of its share in the target documents over its share in all documents."""
    targets = docs.sparkSession.sparkContext.broadcast(np.array(sorted(target_ids), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for part in ta.slices(batches):
            buckets, counts = gram_buckets(part)
            chosen = np.repeat(np.isin(part.column("doc_id").to_numpy(), targets.value), counts)
            totals[0] += np.bincount(buckets[chosen], minlength=BUCKETS)
            totals[1] += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals[0]), pa.array(totals[1])], ["bucket", "target", "raw"])

    totals = docs.mapInArrow(count, "bucket long, target long, raw long").groupBy("bucket").agg(F.sum("target"), F.sum("raw")).orderBy("bucket").collect()
    target, raw = np.array([tuple(r)[1:] for r in totals], np.float64).reshape(-1, 2).T + 1 if totals else np.ones((2, BUCKETS))
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def kth_largest(keys: DataFrame, column: str, k: int, at_once: int = 10_000) -> float:
    """The exact k-th largest value, by narrowing its interval until it holds ``at_once`` rows at most."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    while True:
        inside = keys.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        if step <= 0 or low + step == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        bins = {r.place: tuple(r)[1:] for r in inside.groupBy(place.alias("place")).agg(F.count("*"), F.min(column), F.max(column)).collect()}
        if sum(n for n, _, _ in bins.values()) <= at_once:
            return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - 1]
        for b in sorted(bins, reverse=True):
            number, low, high = bins[b]
            if k <= number:
                break
            k -= number


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, target_sample: int = TARGET_SAMPLE, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents by how much more likely they are as target than as raw text.

    ``target`` has the ``doc_id`` of known target documents; at most about
    ``target_sample`` of them, chosen by a hash, fit its model, while the raw
    model counts every document. Returns one row per input row with an id:
    ``doc_id``, ``log_weight`` (mean log ratio over words and pairs, so that
    length has no say), ``draw`` (log weight in standard deviations plus Gumbel
    noise fixed by id and seed) and ``kept``. Null and blank texts have a log
    weight of 0. Rows that tie at the limit are all kept. Rows with a null id
    are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    targets = target.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    part = min(1.0, target_sample / max(1, targets.count()))
    chosen = targets.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(rows, [r.doc_id for r in chosen.collect()]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            buckets, counts = gram_buckets(part)
            sums = np.concatenate([[0.0], np.cumsum(ratios.value[buckets])])[np.concatenate([[0], np.cumsum(counts)])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(sums) / np.maximum(counts, 1))], ["doc_id", "log_weight"])

    weighed = written(rows.mapInArrow(weigh, "doc_id long, log_weight double"), "weights")
    total, spread = weighed.agg(F.count("*"), F.stddev_pop("log_weight")).first()
    if not total:
        return weighed.select("doc_id", "log_weight", F.lit(0.0).alias("draw"), F.lit(True).alias("kept"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighed.withColumn("draw", F.col("log_weight") / F.lit(spread or 1.0) * 4 - F.log(-F.log(uniform)))
    limit = kth_largest(drawn, "draw", max(1, round(share * total)))
    return drawn.withColumn("kept", F.col("draw") >= limit)
