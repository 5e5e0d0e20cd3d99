"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature holds ``values`` b-bit minimum hashes of a document's distinct word
shingles and is split into ``chunks``. By the pigeonhole principle two
signatures that differ in at most ``max_distance`` values differ in at most
``max_distance // chunks`` of some chunk, so a document is indexed under every
way to leave that many values of a chunk out: documents under the threshold
always share a key. Pairs found this way are confirmed on their full shingle
sets.

Only the groups of linked documents are wanted, not all pairs. Documents with
equal shingle sets count as one. Documents that share keys, directly or through
others, form a cluster, and only documents of one cluster are compared: small
clusters together in a task, large ones in blocks. A task tells which documents
are connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta
from rankcast.llm.near_vectors import linked_parts
from rankcast.llm.tables import components, written


BLOCK = 300


@dataclass(frozen=True)
class Signature:
    """Shape of the signatures: at a similarity of 0.8 two of them differ in 12 of 60 values, with a deviation of 3."""

    values: int = 60
    chunks: int = 12
    max_distance: int = 23

    @property
    def patterns(self) -> list[tuple[int, ...]]:
        """Positions that are compared, for each way to leave the allowed errors of each chunk out."""
        width = self.values // self.chunks
        kept = width - self.max_distance // self.chunks
        return [tuple(c * width + i for i in part) for c in range(self.chunks) for part in combinations(range(width), kept)]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles as sorted hashes, and their number; A-Z count as a-z."""
    data, at = ta.utf8(texts)
    return ta.distinct_sorted(*ta.shingles(*ta.word_hashes(ta.ASCII_LOWER[data], at), size))


def signatures(docs: DataFrame, shingle_size: int, shape: Signature) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature): set_a and set_b are equal for equal shingle sets only."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = ta.mix(np.arange(1, shape.values + 3, dtype=np.uint64) * ta.GOLDEN)
        for part in ta.slices(batches):
            sets, counts = shingle_sets(part.column("text"), shingle_size)
            out = np.zeros((len(counts), shape.values), np.uint16)
            sums = np.zeros((2, len(counts)), np.uint64)
            filled = np.flatnonzero(counts)
            if len(filled):
                starts = (np.cumsum(counts) - counts)[filled]
                for k in range(shape.values):
                    out[filled, k] = (np.minimum.reduceat((sets ^ seeds[k]) * ta.GOLDEN, starts) >> np.uint64(8)).astype(np.uint16)
                for k in range(2):
                    sums[k, filled] = np.add.reduceat(ta.mix(sets ^ seeds[shape.values + k]), starts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array([row.tobytes() for row in out], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def index_keys(signed: DataFrame, shape: Signature) -> DataFrame:
    """(key, id): one row for each way to leave out the allowed errors of a chunk."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(-1, shape.values).astype(np.uint64)
                out = np.empty((len(values), len(shape.patterns)), np.uint64)
                for k, positions in enumerate(shape.patterns):
                    h = np.full(len(values), k, np.uint64)
                    for i in positions:
                        h = ta.mix(h * ta.GOLDEN + values[:, i])
                    out[:, k] = h
                ids = np.repeat(part.column("id").to_numpy(), len(shape.patterns))
                yield pa.RecordBatch.from_arrays([pa.array(out.reshape(-1).view(np.int64)), pa.array(ids)], ["key", "id"])

    return signed.select("id", "signature").mapInArrow(keys, "key long, id long")


def common_counts(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many values each two sets have in common."""
    values, column, number = np.unique(sets, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(counts)), counts)
    shared = number > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(counts), len(counts)), np.float32)
    for start in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        held = np.zeros((len(counts), 2048), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out.astype(np.int64)


def confirmed(clusters: DataFrame, texts: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """(a, b) that connect the same documents as all pairs with ``percent`` of their union in common do.

    ``clusters`` has ``id`` and ``component_id``; documents of one cluster are compared.
    """
    sizes = clusters.groupBy("component_id").agg(F.count("*").alias("members"))
    small = max(1, clusters.count() // BLOCK)
    blocks = F.ceil(F.col("members") / BLOCK)
    placed = clusters.join(sizes, "component_id").withColumn("block", F.pmod(F.xxhash64("id"), blocks)).select(
        "id",
        "component_id",
        F.explode(
            F.when(blocks == 1, F.array(F.struct(F.lit(-1).cast("long").alias("cluster"), F.pmod(F.xxhash64("component_id"), F.lit(small)).alias("x"), F.lit(0).cast("long").alias("y"))))
            .otherwise(
                F.transform(
                    F.sequence(F.lit(0).cast("long"), blocks - 1),
                    lambda other: F.struct(F.col("component_id").alias("cluster"), F.least("block", other).alias("x"), F.greatest("block", other).alias("y")),
                )
            )
        ).alias("task"),
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("component_id", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, cluster = group.column("id").to_numpy(), group.column("component_id").to_numpy()
        sets, counts = shingle_sets(group.column("text"), shingle_size)
        at = np.concatenate([[0], np.cumsum(counts)])
        edges = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        links = []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            own = counts[start:stop]
            common = common_counts(sets[at[start] : at[stop]], own)
            first, _ = linked_parts(100 * common >= percent * (own[:, None] + own[None, :] - common))
            links.append(np.stack([ids[start:stop], ids[start:stop][first]]))
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    # Members of large clusters are repeated for every block, which size estimates leave out.
    rows = placed.hint("merge").join(texts, "id").select("task", "id", "component_id", "text")
    return rows.groupBy("task").applyInArrow(lambda group: compare(group.drop_columns(["task"])), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80, shape: Signature = Signature()) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, directly or through others.

    Returns one row per input row with an id: ``doc_id``, ``n_shingles`` (size
    of the set), ``component_id`` (smallest id of the group) and ``kept``
    (whether the document is that one). Words stand between ASCII white space;
    a text with fewer words than a shingle counts as one shingle. Null texts
    and texts without words are linked with nothing. Rows with a null id are
    left out. Other columns are ignored.
    """
    signed = written(signatures(docs, shingle_size, shape), "signatures")
    sets = ["n_shingles", "set_a", "set_b"]
    classes = written(signed.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")

    keys = index_keys(classes, shape)
    ends = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("high")
    # A document has many keys, which size estimates leave out, so this join must not broadcast.
    shared = written(keys.join(ends.hint("merge"), "key").select("id", "low").distinct(), "shared-keys")
    clusters = written(components(shared, "id", "low"), "clusters")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(clusters, "id", "left_semi").dropDuplicates(["id"])
    links = confirmed(clusters, texts, shingle_size, percent)

    found = classes.select(*sets, "id").join(components(links), "id", "left").select(*sets, F.coalesce("component_id", "id").alias("component_id"))
    out = signed.select("doc_id", *sets).join(found, sets, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
