"""Vectors within a cosine threshold, by a dual traversal of cover trees.

On unit vectors a cosine bound is a bound on distance. Equal vectors are merged
into one that carries their number. Vectors are put into blocks around sampled centres. Every block gets a cover tree: nodes of one
level are more than its radius apart, radii halve from level to level, and each
node knows how far its farthest member lies. Two blocks, and then two nodes,
are compared further only if their covering radii leave room for a pair under
the threshold; if they leave no room for a pair above it, all their pairs are
counted at once. A task compares many blocks with many others, so that each is
sent to few tasks. Where radii rule out too little, as among vectors without
clusters, one matrix product compares all members of both nodes. The result is
exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.tables import components, written

BLOCK = 2048
MOST_CENTRES = 1024
SLACK = 1e-7
#: Vectors of one part, in bytes; a task holds two parts.
PART_BYTES = 32 << 20
#: Share of a node pair's child pairs that may stay open before all members are compared at once.
UNPRUNED = 0.5


def unit_rows(vectors: list[list[float] | None]) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have a direction, and those scaled to length 1."""
    width = max((len(v) for v in vectors if v), default=1)
    rows = np.array([v if v is not None and len(v) == width and None not in v else [np.nan] * width for v in vectors], np.float64).reshape(-1, width)
    largest = np.abs(rows).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    rows = rows[good] / largest[good][:, None]
    return good, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * np.asarray(cosine)))


class CoverTree:
    """Nested nodes over the rows of ``points``; a node's members are ``order[start:stop]``, its own point the first.

    ``weight`` is what each node's members count for together, given what each point does.
    """

    def __init__(self, points: np.ndarray, copies: np.ndarray) -> None:
        self.points, self.copies, self.order = points, copies, np.arange(len(points))
        self.start, self.stop, self.radius, self.children = [0], [len(points)], [2.0], [None]
        waiting = [(0, 2.0)]
        while waiting:
            node, bound = waiting.pop()
            members = self.order[self.start[node] : self.stop[node]].copy()
            near = distance(points[members] @ points[members[0]])
            self.radius[node] = float(near.max())
            if self.radius[node] <= 1e-7:
                continue
            while bound > self.radius[node]:
                bound /= 2
            at, left, kids = self.start[node], np.arange(len(members)), []
            covered = distance(points[members] @ points[members].T) <= bound
            while len(left):
                own = covered[left[0], left]
                own[0] = True
                self.order[at : at + own.sum()] = members[left[own]]
                kids.append(len(self.start))
                self.start.append(at)
                self.stop.append(at := at + int(own.sum()))
                self.radius.append(0.0)
                self.children.append(None)
                if own.sum() > 1:
                    waiting.append((kids[-1], bound))
                left = left[~own]
            self.children[node] = np.array(kids)
        self.start, self.stop, self.radius = np.array(self.start), np.array(self.stop), np.array(self.radius)
        self.leaf = np.array([c is None for c in self.children])
        self.centre = self.order[self.start]
        sums = np.concatenate([[0], np.cumsum(copies[self.order])])
        self.weight = sums[self.stop] - sums[self.start]

    def members(self, node: int) -> np.ndarray:
        return self.order[self.start[node] : self.stop[node]]

    def below(self, node: int) -> np.ndarray:
        return np.array([node]) if self.leaf[node] else self.children[node]


def linked_parts(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links, the first row that it is connected with."""
    rows = np.arange(len(linked))
    while True:
        columns = np.where(linked, rows[:, None], len(rows)).min(axis=0)
        new = np.minimum(rows, np.where(linked, columns[None, :], len(rows)).min(axis=1))
        new = new[new]
        if (new == rows).all():
            return rows, columns
        rows = new


def linked_pairs(a: CoverTree, b: CoverTree, threshold: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]], list[tuple[int, int]]]:
    """Counts of links for each point of both trees, and links that connect the same points: (row of a, row of a) and (row of b, row of a)."""
    reach = float(distance(threshold))
    counts = np.zeros(len(a.points) + 1, np.int64), np.zeros(len(b.points) + 1, np.int64)
    single = np.zeros(len(a.points), np.int64), np.zeros(len(b.points), np.int64)
    within: list[tuple[int, int]] = []
    across: list[tuple[int, int]] = []
    waiting = [(0, 0)]
    while waiting:
        i, j = waiting.pop()
        rows, columns = a.below(i), b.below(j)
        cosine = a.points[a.centre[rows]] @ b.points[b.centre[columns]].T
        farthest = reach + a.radius[rows].max() + b.radius[columns].max() + SLACK
        close = cosine >= 1 - farthest**2 / 2
        if close.mean() > UNPRUNED:
            # Radii rule out too little here: one product of all members is cheaper than going down.
            rows, columns = a.members(i), b.members(j)
            linked = a.points[rows] @ b.points[columns].T >= threshold
            r, c = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(r):
                continue
            rows, columns, linked = rows[r], columns[c], linked[np.ix_(r, c)]
            single[0][rows] += linked @ b.copies[columns]
            single[1][columns] += a.copies[rows] @ linked
            row_part, column_part = linked_parts(linked)
            within += zip(rows.tolist(), rows[row_part].tolist(), strict=True)
            across += zip(columns.tolist(), rows[column_part].tolist(), strict=True)
            continue
        r, c = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        if not len(r):
            continue
        rows, columns, cosine = rows[r], columns[c], cosine[np.ix_(r, c)]
        apart, room = distance(cosine), a.radius[rows][:, None] + b.radius[columns][None, :]
        leaves = a.leaf[rows][:, None] & b.leaf[columns][None, :]
        linked = np.where(leaves, cosine >= threshold, apart + room <= reach - SLACK)
        further = ~leaves & ~linked & (apart <= room + reach + SLACK)
        waiting += [(rows[x], columns[y]) for x, y in zip(*np.nonzero(further), strict=True)]
        r, c = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(r):
            continue
        rows, columns, linked = rows[r], columns[c], linked[np.ix_(r, c)]
        for tree, nodes, totals, most in ((a, rows, linked @ b.weight[columns], counts[0]), (b, columns, a.weight[rows] @ linked, counts[1])):
            np.add.at(most, tree.start[nodes], totals)
            np.add.at(most, tree.stop[nodes], -totals)
        row_part, column_part = linked_parts(linked)
        for tree, nodes, part, out in ((a, rows, row_part, within), (b, columns, column_part, across)):
            for node, first in zip(nodes, part, strict=True):
                out += [(int(m), int(a.centre[rows[first]])) for m in tree.order[tree.start[node] : tree.stop[node]]]
    ordered = []
    for tree, change, own in zip((a, b), counts, single, strict=True):
        own[tree.order] += np.cumsum(change[:-1])
        ordered.append(own)
    return ordered[0], ordered[1], within, across


def deal_tiles(blocks: dict[int, int], near: np.ndarray, widths: np.ndarray, cores: int) -> pa.Table:
    """Where each block is compared: ``(cell, block, part, low, high)``, one row for every tile that takes it.

    ``blocks`` has the number of blocks of each cell, ``near`` tells which cells
    can have links, and ``widths`` how long their vectors are. Blocks are put
    into parts of up to ``PART_BYTES``, and a tile is two parts. So a block is
    sent to each part once, not to every other block. There are at least some
    three tiles for each core.
    """
    cell = np.repeat(np.array(sorted(blocks), np.int64), [blocks[c] for c in sorted(blocks)])
    block = np.concatenate([np.zeros(0, np.int64), *(np.arange(blocks[c]) for c in sorted(blocks))])
    ends = np.cumsum(widths[cell] * BLOCK * 8)
    size = min(PART_BYTES, max(1, int(ends.max(initial=1) / np.sqrt(6 * cores))))
    part = np.unique((ends - 1) // size, return_inverse=True)[1].astype(np.int64)
    holds = np.zeros((len(near), part.max(initial=-1) + 1), np.float32)
    holds[cell, part] = 1
    row, other = np.nonzero((near.astype(np.float32) @ holds > 0)[cell])
    own = part[row]
    return pa.table({"cell": cell[row], "block": block[row], "part": own, "low": np.minimum(own, other), "high": np.maximum(own, other)})


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``threshold``, directly or through others.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per input row
    with an id: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id of the group) and ``kept`` (whether the
    vector is that one). Vectors that are null, zero, or hold a null or a
    non-finite number are linked with nothing, and so are vectors of different
    lengths with each other. Rows with a null id are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null")
    sizes = F.size("embedding")
    usable = rows.where("embedding is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf')) and exists(embedding, x -> x <> 0)")
    usable = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    usable = written(usable.withColumn("width", sizes), "vectors")
    widths = {r.width: r.n for r in usable.groupBy("width").agg(F.count("*").alias("n")).collect()}
    centres = {}
    for width, n in widths.items():
        sample = usable.where(F.col("width") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(MOST_CENTRES, n // BLOCK))).select("embedding").collect()
        centres[width] = unit_rows([r.embedding for r in sample])[1]
    first = dict(zip(centres, np.cumsum([0, *map(len, centres.values())]).tolist(), strict=False))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths_here = batch.column("width").to_numpy()
            for width in np.unique(widths_here):
                part = batch.filter(pa.array(widths_here == width))
                points = unit_rows(part.column("embedding").to_pylist())[1]
                cosine = points @ centres[width].T
                cell = cosine.argmax(axis=1)
                near = distance(cosine[np.arange(len(cell)), cell])
                data = pa.array([p.tobytes() for p in points], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("copies"), data, pa.array(cell + first[width]), pa.array(near)], ["vec_id", "copies", "point", "cell", "near"])

    placed = usable.mapInArrow(place, "vec_id long, copies long, point binary, cell long, near double")
    cells = {r.cell: (max(1, round(r.n / BLOCK)), r.radius) for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("near").alias("radius")).collect()}
    reach = float(distance(threshold))
    near = np.zeros((sum(map(len, centres.values())),) * 2, bool)
    for width, points in centres.items():
        own = slice(first[width], first[width] + len(points))
        radius = np.array([cells.get(c, (0, 0.0))[1] for c in range(own.start, own.stop)])
        near[own, own] = (distance(points @ points.T) <= radius[:, None] + radius[None, :] + reach + SLACK) | np.eye(len(points), dtype=bool)
    widest = np.repeat([*centres, 0], [*map(len, centres.values()), 0])
    tiles = vectors.sparkSession.createDataFrame(deal_tiles({c: n for c, (n, _) in cells.items()}, near, widest, vectors.sparkSession.sparkContext.defaultParallelism))

    def tree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        ids, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
        points = np.frombuffer(b"".join(group.column("point").to_pylist()), np.float64).reshape(len(ids), -1)
        return pa.table({"cell": [key[0].as_py()], "block": [key[1].as_py()], "ids": pa.array([ids.tobytes()], pa.binary()), "tree": pa.array([pickle.dumps(CoverTree(points, copies))], pa.binary())})

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        parts, cell = group.column("part").to_numpy(), group.column("cell").to_numpy()
        ids = [np.frombuffer(i.as_buffer(), np.int64) for i in group.column("ids")]
        trees = [pickle.loads(t.as_buffer()) for t in group.column("tree")]
        counts, links = [np.zeros(len(i), np.int64) for i in ids], [np.zeros((0, 2), np.int64)]
        for x in np.flatnonzero(parts == low):
            for y in np.flatnonzero((parts == high) & near[cell[x], cell]):
                if low == high and y < x:
                    continue
                of_x, of_y, within, across = linked_pairs(trees[x], trees[y], threshold)
                counts[x] += of_x - (x == y)
                if x != y:
                    counts[y] += of_y
                for side, found in ((x, within), (y, across)):
                    rows = np.array(found, np.int64).reshape(-1, 2)
                    pairs = np.stack([ids[side][rows[:, 0]], ids[x][rows[:, 1]]], axis=1)
                    links.append(np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0))
        pairs = np.unique(np.concatenate(links), axis=0)
        every, number = np.concatenate(ids), np.concatenate(counts)
        every, number = every[number > 0], number[number > 0]
        columns = [every, pairs[:, 0]], [number, np.zeros(len(pairs), np.int64)], [every, pairs[:, 1]]
        return pa.table(dict(zip(("vec_id", "n_links", "other"), map(np.concatenate, columns), strict=True)))

    block = F.expr("pmod(xxhash64(vec_id), element_at(parts, cast(cell + 1 as int)))").alias("block")
    parts = F.array(*[F.lit(cells.get(c, (1,))[0]) for c in range(sum(map(len, centres.values())) or 1)])
    dealt = placed.withColumn("parts", parts).select("vec_id", "copies", "point", "cell", block)
    trees = written(dealt.groupBy("cell", "block").applyInArrow(tree, "cell long, block long, ids binary, tree binary"), "trees")
    sides = trees.join(tiles, ["cell", "block"]).select("low", "high", "part", "cell", "ids", "tree")
    found = written(sides.groupBy("low", "high").applyInArrow(compare, "vec_id long, n_links long, other long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("id", "vec_id")
    merged = usable.join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    merged = merged.select("embedding", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    out = rows.join(merged, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
