"""Removal of byte strings that already stand in an earlier document.

A string of ``length`` bytes is repeated if it also starts in a document with a
smaller id. Comparing a suffix at every byte would multiply the corpus many
times, so suffixes are first thinned without losing any repeat: every window of
``length`` bytes is filed under the smallest hash of the ``GRAM``-byte strings
inside it. Equal windows are filed alike, and neighbouring windows mostly
share their entry, so a *run* of windows moves as one.

1. Each chunk of documents tells its entries, and learns which of them other
   documents have too.
2. Only runs under those go on. Suffixes are dealt out by their leading bytes,
   in ranges between sampled splitters; equal leading bytes are never divided,
   so no string has to be compared across a boundary. Each range is sorted and
   gives for every window the first document that holds it.
3. The answers return to the chunks, where covered bytes are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta
from rankcast.llm.chunks import document_chunks, pack, text_bytes, unpack

GRAM = 16
RANGE_BYTES = 8 << 20
#: Text to sample splitters from: a share of all, but at least so many bytes.
SAMPLE_SHARE = 1 / 256
SAMPLE_BYTES = 2 << 20


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of every span, one span after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as numbers that sort as the bytes do."""
    return data[at[:, None] + np.arange(8)].view(">u8")[:, 0].astype(np.uint64)


class Runs:
    """Runs of neighbouring windows with one entry, over a slice of whole documents."""

    def __init__(self, part: pa.RecordBatch, length: int) -> None:
        self.data, self.at = ta.utf8(part.column("text"))
        self.ids = part.column("doc_id").to_numpy()
        self.length = length
        n = len(self.data) - length + 1
        if n <= 0:
            self.starts = self.counts = self.docs = np.zeros(0, np.int64)
            self.entries = self.keys = np.zeros(0, np.uint64)
            return
        sums = ta.prefix_hash(self.data)
        grams = np.arange(len(self.data) - GRAM + 1)
        self.grams = low = ta.span_hash(sums, grams, grams + GRAM)
        width, done = length - GRAM + 1, 1
        while done < width:
            step = min(done, width - done)
            low = np.minimum(low[:-step], low[step:])
            done += step
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.at))[:n]
        inside = np.arange(n) + length <= self.at[1:][doc]
        same = np.concatenate([[False], inside[:-1] & (low[1:] == low[:-1])])
        self.starts = np.flatnonzero(inside & ~same)
        stops = np.flatnonzero(inside & ~np.concatenate([same[1:] & inside[1:], [False]])) + 1
        self.counts = stops - self.starts
        self.docs = self.ids[doc[self.starts]]
        self.entries = low[self.starts]
        self.keys = ta.span_hash(sums, self.starts, stops + length - 1)

    def leading(self, which: np.ndarray) -> np.ndarray:
        """The first eight bytes of each run's suffix, which starts at the entry's own string."""
        options = self.starts[which][:, None] + np.arange(self.length - GRAM + 1)
        found = (self.grams[options] == self.entries[which][:, None]).argmax(axis=1)
        return words_at(self.data, self.starts[which] + found)

    def texts(self, which: np.ndarray) -> pa.Array:
        """All bytes of each run."""
        lengths = self.counts[which] + self.length - 1
        flat = self.data[spans(self.starts[which], lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def chunk_runs(documents: pa.Table, length: int) -> Iterator[Runs]:
    for packed in documents.column("documents"):
        for part in ta.slices(unpack(packed.as_py()).to_batches()):
            yield Runs(part, length)


def first_documents(texts: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """The smallest document of each run's windows among all runs given, run after run.

    Windows are sorted by their leading eight bytes first; only a hash of the rest orders those that are still equal.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    starts = spans(np.cumsum(sizes) - sizes, counts)
    leading, rest = words_at(data, starts), ta.span_hash(ta.prefix_hash(data), starts + 8, starts + length)
    owners = np.repeat(docs, counts)
    order = np.lexsort((rest, leading))
    new = np.ones(len(order), bool)
    new[1:] = (leading[order][1:] != leading[order][:-1]) | (rest[order][1:] != rest[order][:-1])
    out = np.empty(len(order), np.int64)
    out[order] = np.minimum.reduceat(owners[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return out


def splitters(docs: DataFrame, size: int, ranges: int, length: int) -> np.ndarray:
    """Leading bytes that divide a sample's suffixes evenly; the sample only affects how even the ranges are.

    It is drawn by a hash of the id from the whole table, whose texts have
    ``size`` bytes, so the table's order doesn't matter and the sample grows
    with the number of ranges.
    """
    share = max(SAMPLE_SHARE, SAMPLE_BYTES / max(1, size))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            runs = Runs(part, length)
            which = np.arange(0, len(runs.starts), 50)
            if len(which):
                yield pa.RecordBatch.from_arrays([pa.array([runs.leading(which).tobytes()], pa.binary())], ["words"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    words = np.sort(np.frombuffer(b"".join(bytes(r.words) for r in sample.mapInArrow(leading, "words binary").collect()), np.uint64))
    return np.unique(words[np.linspace(0, len(words) - 1, ranges + 1).astype(int)[1:-1]]) if len(words) else words


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns one row per input row with an id: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs of bytes) and ``kept`` (the
    remaining bytes). Texts count as UTF-8; a null text is empty. Strings are
    judged on the input, so removal in one document never changes another.
    Rows with the same id count as one document. Rows with a null id are left out.
    """
    size = text_bytes(docs)
    ranges = max(8, size // RANGE_BYTES)
    bounds = splitters(docs, size, ranges, length)
    chunks = document_chunks(docs, size)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = list(chunk_runs(pa.Table.from_batches([batch.slice(row, 1)]), length))
                entries, docs_of = np.concatenate([r.entries for r in own]), np.concatenate([r.docs for r in own])
                order = np.lexsort((docs_of, entries))
                entries, docs_of = entries[order], docs_of[order]
                new = np.ones(len(entries), bool)
                new[1:] = entries[1:] != entries[:-1]
                several = np.zeros(len(entries), bool)
                several[:-1] = ~new[1:] & (docs_of[1:] != docs_of[:-1])
                distinct = entries[new]
                twice = np.add.reduceat(several, np.flatnonzero(new)) > 0 if len(entries) else several
                bucket = distinct % np.uint64(ranges)
                for b in np.unique(bucket):
                    told = pack(pa.table({"entry": distinct[bucket == b], "twice": twice[bucket == b]}))
                    yield pa.RecordBatch.from_pylist([{"bucket": int(b), "chunk": batch.column("chunk")[row].as_py(), "entries": told}])

    def shared(told: pa.Table) -> pa.Table:
        tables = [unpack(x.as_py()) for x in told.column("entries")]
        entries = [t.column("entry").to_numpy() for t in tables]
        every = np.sort(np.concatenate(entries))
        twice = [e[t.column("twice").to_numpy(zero_copy_only=False)] for e, t in zip(entries, tables, strict=True)]
        known = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *twice]))

        def own(chunk: np.ndarray) -> bytes:
            if len(known):
                chunk = chunk[known[np.minimum(np.searchsorted(known, chunk), len(known) - 1)] == chunk]
            return pack(pa.table({"entry": chunk if len(known) else chunk[:0]}))

        return pa.table({"chunk": told.column("chunk"), "entries": pa.array([own(e) for e in entries], pa.binary())})

    def candidates(documents: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpack(x.as_py()).column("entry").to_numpy() for x in answers.column("entries"))]))
        parts = []
        for runs in chunk_runs(documents, length):
            which = np.flatnonzero(np.isin(runs.entries, known))
            if len(which):
                order = which[np.lexsort((runs.docs[which], runs.keys[which]))]
                keys = runs.keys[order]
                which = order[np.concatenate([[True], keys[1:] != keys[:-1]])]
                parts.append(pa.table({"key": runs.keys[which], "entry": runs.entries[which], "leading": runs.leading(which), "doc": runs.docs[which], "text": runs.texts(which)}))
        if not parts:
            return pa.table({"range": pa.array([], pa.int64()), "chunk": pa.array([], pa.int64()), "runs": pa.array([], pa.binary())})
        table = pa.concat_tables(parts).combine_chunks()
        keys = table.column("key").to_numpy()
        order = np.lexsort((table.column("doc").to_numpy(), keys))
        table = table.take(pa.array(order[np.concatenate([[True], keys[order][1:] != keys[order][:-1]])]))
        place = np.searchsorted(bounds, table.column("leading").to_numpy(), side="right")
        table = table.drop_columns(["leading"])
        used = np.unique(place)
        return pa.table({
            "range": pa.array(used.astype(np.int64)),
            "chunk": pa.array(np.full(len(used), documents.column("chunk")[0].as_py())),
            "runs": pa.array([pack(table.filter(pa.array(place == p)).combine_chunks()) for p in used], pa.binary()),
        })

    def firsts(asked: pa.Table) -> pa.Table:
        tables = [unpack(x.as_py()) for x in asked.column("runs")]
        every = pa.concat_tables(tables).combine_chunks()
        keys, docs_of = every.column("key").to_numpy(), every.column("doc").to_numpy()
        order = np.lexsort((docs_of, keys))
        order = order[np.concatenate([[True], keys[order][1:] != keys[order][:-1]])]
        keys, docs_of, entries = keys[order], docs_of[order], every.column("entry").to_numpy()[order]
        _, back, number = np.unique(entries, return_inverse=True, return_counts=True)
        mixed = number[back] > 1
        counts = np.ones(len(order), np.int64)
        texts = every.column("text").take(pa.array(order[mixed]))
        counts[mixed] = pc.binary_length(texts).to_numpy() - length + 1
        ends = np.concatenate([[0], np.cumsum(counts)])
        found = np.repeat(docs_of, counts)
        if mixed.any():
            found[spans(ends[:-1][mixed], counts[mixed])] = first_documents(texts.to_pylist(), docs_of[mixed], length)
        answer = pa.table({"key": keys, "first": pa.LargeListArray.from_arrays(pa.array(ends), pa.array(found))})
        own_rows = [pa.array(np.searchsorted(keys, t.column("key").to_numpy())) for t in tables]
        return pa.table({"chunk": asked.column("chunk"), "firsts": pa.array([pack(answer.take(rows).combine_chunks()) for rows in own_rows], pa.binary())})

    def remove(documents: pa.Table, answers: pa.Table) -> pa.Table:
        tables = [unpack(x.as_py()) for x in answers.column("firsts")]
        out = []
        if tables:
            known = pa.concat_tables(tables).combine_chunks()
            known = known.take(pa.array(np.argsort(known.column("key").to_numpy()))).combine_chunks()
            keys, lists = known.column("key").to_numpy(), known.column("first").chunk(0)
            flat, begin = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        for runs in chunk_runs(documents, length):
            change = np.zeros(len(runs.data) + 1, np.int64)
            if tables and len(runs.starts):
                at = np.minimum(np.searchsorted(keys, runs.keys), len(keys) - 1)
                which = np.flatnonzero(keys[at] == runs.keys)
                at, counts = at[which], runs.counts[which]
                several = begin[at + 1] - begin[at] > 1
                windows = spans(runs.starts[which], counts)
                place = np.repeat(begin[at], counts) + np.where(np.repeat(several, counts), windows - np.repeat(runs.starts[which], counts), 0)
                windows = windows[flat[place] < np.repeat(runs.docs[which], counts)]
                np.add.at(change, windows, 1)
                np.add.at(change, windows + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            first = gone & ~np.concatenate([[False], gone[:-1]]) if len(gone) else gone
            filled = runs.at[:-1][np.diff(runs.at) > 0]
            first[filled] = gone[filled]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[runs.at])
            removed, sizes = total(gone), np.diff(runs.at)
            offsets = np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(runs.ids), [None, pa.py_buffer(offsets), pa.py_buffer(runs.data[~gone])])
            out.append(pa.table({"doc_id": runs.ids, "n_bytes": sizes, "n_removed": removed, "n_spans": total(first), "kept": kept}))
        return pa.concat_tables(out)

    known = chunks.mapInArrow(tell, "bucket long, chunk long, entries binary").repartition(ranges, "bucket").groupBy("bucket").applyInArrow(shared, "chunk long, entries binary")
    asked = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(candidates, "range long, chunk long, runs binary")
    answers = asked.repartition(ranges, "range").groupBy("range").applyInArrow(firsts, "chunk long, firsts binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
