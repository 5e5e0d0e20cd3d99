"""Phrases whose words keep company, counted by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, again and again. A
phrase is counted from the scan after both its subphrases (all but its last
word, and all but its first) have reached the least count, and for one full
cycle of shards, so longer phrases start while shorter ones are still being
counted (Brin et al., "Dynamic Itemset Counting and Implication Rules for
Market Basket Data", 1997).

Which phrases have reached the least count is kept in a table of fixed size,
indexed by hash: the scan in which the first phrase of a slot got there. Two
phrases in one slot can only make the search count more, since a slot's scan
never changes once it is set. A last scan counts the phrases found word for
word, so results are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta
from rankcast.llm.tables import written
from rankcast.session import new_run_dir

SHARDS = 2
SLOT_BITS = 24
NEVER = 255
CHUNK_BYTES = 12 << 20
MOST_HELD = 500_000
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_WORDS = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts, and all their words as numbers of these, with -1 between pieces."""
    joined = b"\n".join(t or b"" for t in texts.cast(pa.binary()).to_pylist())
    words = joined.lower().translate(TO_WORDS).replace(b"\n", b" \n ").split(b" ")
    coded = pa.array(words, pa.binary()).dictionary_encode()
    ids, known = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    number = np.cumsum([w not in (b"", b"\n") for w in known]) - 1
    number[[i for i, w in enumerate(known) if w == b"\n"]] = -1
    if b"" in known:
        ids = ids[ids != known.index(b"")]
    return pa.array([w for w in known if w not in (b"", b"\n")], pa.binary()), number[ids].astype(np.int32)


def word_shards(docs: DataFrame, path: str) -> DataFrame:
    """Write the words of all texts, by language, in shards of about equal size under ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = 0
        for part in ta.slices(batches, size=CHUNK_BYTES):
            langs = part.column("lang")
            for lang in langs.unique().to_pylist():
                words, ids = split_words(part.filter(pc.equal(langs, lang)).column("text"))
                texts = np.array([lang, *(w.decode("latin-1") for w in words.to_pylist())], object)
                known = pd.util.hash_array(texts, categorize=False)
                hashes = ta.mix(known[1:] + ta.mix(known[:1])).tobytes()
                shard = (shard + 1) % SHARDS
                row = [pa.array([lang]), pa.array([words.to_pylist()], pa.list_(pa.binary())), *(pa.array([data], pa.binary()) for data in (hashes, ids.tobytes())), pa.array([shard], pa.int32())]
                yield pa.RecordBatch.from_arrays(row, ["lang", "words", "hashes", "ids", "shard"])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = "lang string, words array<binary>, hashes binary, ids binary, shard int"
    rows.mapInArrow(encode, schema).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def candidates(chunk: dict, reached: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of each length whose subphrases have reached the least count: length, places, hashes, and the first scan that counts each."""
    ids = np.frombuffer(chunk["ids"], np.int32)
    places = np.flatnonzero(ids >= 0)
    single = np.zeros(len(ids), np.uint64)
    single[places] = np.frombuffer(chunk["hashes"], np.uint64)[ids[places]]
    hashes, start = single[places], np.zeros(len(places), np.int16)
    for size in range(1, longest + 1):
        yield size, places, hashes, start
        # No phrase counts as reached before its own count began, whatever else is in its slot.
        own = np.maximum(reached[slots(hashes)], start)
        known = np.full(len(ids) + 1, NEVER, np.int16)
        known[places] = own
        both = np.maximum(own, known[places + 1])
        kept = both < NEVER
        places, start = places[kept], both[kept] + np.int16(1)
        hashes = ta.mix(hashes[kept] * ta.GOLDEN + single[places + size])


def packed(reached: np.ndarray) -> bytes:
    """The table of slots as tasks get it; most slots are empty, so it is small."""
    return zlib.compress(reached.tobytes(), 1)


def unpacked(table: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table), np.uint8)


def scan(shard: DataFrame, reached: np.ndarray, step: int, longest: int) -> DataFrame:
    """Counts of the phrases that are due in this scan: (phrase, size, last, n), ``last`` being the last scan of its cycle."""
    table = packed(reached)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = unpacked(table)
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            for size, _, hashes, start in candidates(chunk, reached, longest):
                due = (start <= step) & (step < start + SHARDS)
                phrases, first, n = np.unique(hashes[due], return_index=True, return_counts=True)
                last = start[due][first] + SHARDS - 1
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(np.full(len(n), size, np.int16)), pa.array(last.astype(np.int16)), pa.array(n.astype(np.int64))], ["phrase", "size", "last", "n"])

    return shard.select("hashes", "ids").mapInArrow(count, "phrase long, size short, last short, n long")


def frequent_slots(shards: DataFrame, least: int, longest: int) -> np.ndarray:
    """Slots of all phrases with at least ``least`` occurrences: the scan in which each was first reached, else ``NEVER``."""
    reached = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    slot = F.when(F.col("n") >= least, F.shiftrightunsigned("phrase", 64 - SLOT_BITS))
    grows = F.when(F.col("size") < longest, F.col("last"))
    open_counts, step, final = None, 0, SHARDS - 1
    while step <= final:
        counts = scan(shards.where(F.col("shard") == step % SHARDS), reached, step, longest)
        if open_counts is not None:
            counts = counts.union(open_counts)
        counts = counts.groupBy("phrase", "size", "last").agg(F.sum("n").alias("n"))
        # A phrase whose cycle ends below the least count has no more use.
        counts = written(counts.where((F.col("n") >= least) | (F.col("last") > step)), "phrase-counts")
        # One row for each slot at most, whatever the corpus.
        new = counts.groupBy(slot.alias("slot")).agg(F.max(grows).alias("last")).toArrow().to_pandas()
        found = new["slot"].dropna().astype(np.int64)
        reached[found[reached[found] == NEVER]] = step
        # A longer phrase may start one scan after its parts did, or after they reached the least count.
        if new["last"].notna().any():
            final = max(final, int(new["last"].max()) + 1, step + SHARDS if len(new.dropna()) else 0)
        open_counts = counts.where((F.col("n") < least) & (F.col("last") > step))
        step += 1
    return reached


def exact_counts(shards: DataFrame, reached: np.ndarray, least: int, longest: int) -> DataFrame:
    """(lang, phrase, size, f) of every phrase with at least ``least`` occurrences, and with size 0 the number of all words."""
    table = packed(reached)

    def rows(totals: Counter) -> pa.RecordBatch:
        langs, phrases, sizes = zip(*totals, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(langs), pa.array(phrases, pa.binary()), pa.array(sizes, pa.int16()), pa.array(totals.values(), pa.int64())], ["lang", "phrase", "size", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = unpacked(table)
        totals: Counter = Counter()
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            ids, words, lang = np.frombuffer(chunk["ids"], np.int32), np.array([*chunk["words"], b""], object), chunk["lang"]
            totals[lang, b"", 0] += int((ids >= 0).sum())
            for size, places, hashes, _ in candidates(chunk, reached, longest):
                at = places[reached[slots(hashes)] != NEVER]
                code = ids[at].astype(np.int64)
                for i in range(1, size):
                    code = np.unique(code, return_inverse=True)[1] * len(words) + ids[at + i]
                _, first, n = np.unique(code, return_index=True, return_counts=True)
                for phrase, times in zip(words[ids[at[first][:, None] + np.arange(size)]].tolist(), n.tolist(), strict=True):
                    totals[lang, b" ".join(phrase), size] += times
            if len(totals) >= MOST_HELD:
                yield rows(totals)
                totals.clear()
        if totals:
            yield rows(totals)

    found = shards.drop("shard").mapInArrow(count, "lang string, phrase binary, size short, f long")
    totals = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("f").alias("f"))
    return totals.where((F.col("f") >= least) | (F.col("size") == 0))


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by how much oftener they occur than their parts suggest.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, and a null
    text has no words. Texts are read in lower case (A to Z), cut into pieces at
    punctuation and line ends, and into words at spaces. A phrase needs ``least``
    occurrences ``a``. Cut in two, with ``l`` and ``r`` occurrences of its parts
    among ``n`` words, it scores floor(1000 a n / (l r)); the cut that scores
    least counts, the first of equals. A phrase that never occurs outside one
    longer phrase is left out. Repeated rows count each time.
    Returns lang, rank, phrase, a, l, r, n, score.
    """
    shards = word_shards(docs, new_run_dir(docs.sparkSession, "word-shards"))
    counts = written(exact_counts(shards, frequent_slots(shards, least, longest), least, longest), "phrases")
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    known = counts.where("size > 0")
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    run = "array_join(slice(split(phrase, ' '), {0}, {1}), ' ')"
    inner = phrases.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)"))).withColumn("from", F.explode(F.expr("sequence(1, size - length + 1)")))
    inner = inner.groupBy("lang", F.expr(run.format("from", "length")).alias("phrase")).agg(F.max("a").alias("outer"))
    cuts = phrases.join(inner, ["lang", "phrase"], "left").where("outer is null or outer < a").drop("outer")
    cuts = cuts.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", F.expr(run.format("1", "k"))).withColumn("right", F.expr(run.format("k + 1", "size - k")))
    for side in ("left", "right"):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])), ["lang", side])
    score = F.expr("cast(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) as decimal(38,0)) div cast(cast(l as decimal(19,0)) * cast(r as decimal(19,0)) as decimal(38,0))")
    scored = cuts.join(words, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
