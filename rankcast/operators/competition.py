"""Who competes with whom in the charts, and how hard each chart tier is to enter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.bands import RANK_BANDS, rank_band
from rankcast.operators.util import not_null

CHART_DAY = ["store", "country", "category", "date"]
# Apps of a market that one task compares with as many others.
BLOCK = 8192
# Pairs of apps, and meetings of apps, that a task holds at a time.
CELLS = 1 << 21
MEETINGS = "store string, country string, app_id string, competitor_id string, meetings long, mean_gap double"


def chart_histories(panel: DataFrame) -> DataFrame:
    """One row for each app and chart: its tiers, each a number for the day and rank band, and its best position in each."""
    best = panel.where((F.col("position") >= 1) & not_null(*CHART_DAY, "app_id")).groupBy(*CHART_DAY, "app_id").agg(F.min("position").cast("int").alias("position"))
    band = F.array_position(F.array(*map(F.lit, RANK_BANDS)), rank_band("position"))
    tier = (F.unix_date("date") * len(RANK_BANDS) + band).cast("int")
    days = best.groupBy("store", "country", "category", "app_id").agg(F.collect_list(F.struct(tier.alias("tier"), "position")).alias("days"))
    return days.select("store", "country", "category", "app_id", F.col("days.tier").alias("tiers"), F.col("days.position").alias("positions"))


def _entries(block: pa.Table, categories: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The apps of a block in order of their ids, and for each day in a chart: the app's number, the tier and the position."""
    ids = pc.unique(block.column("app_id"))
    ids = ids.take(pc.sort_indices(ids))
    days = pc.list_value_length(block.column("tiers")).to_numpy()
    app, category = (np.repeat(pc.index_in(block.column(c), of).to_numpy(), days) for c, of in (("app_id", ids), ("category", categories)))
    tier, position = (pc.list_flatten(block.column(c)).to_numpy().astype(np.int64) for c in ("tiers", "positions"))
    return ids, app.astype(np.int64), (category.astype(np.int64) << 32) + tier, position


def block_meetings(left: pa.Table, right: pa.Table, most: int | None) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Apps of ``left`` with those of ``right`` that they met, the meetings and the mean distance; at most ``most`` for each app, if given."""
    categories = pc.unique(pa.chunked_array([*left.column("category").chunks, *right.column("category").chunks]))
    (ids, app, tier, position), (others, other, other_tier, other_position) = (_entries(side, categories) for side in (left, right))
    by_app, by_tier = np.argsort(app, kind="stable"), np.argsort(other_tier, kind="stable")
    app, tier, position = app[by_app], tier[by_app], position[by_app]
    other, other_tier, other_position = other[by_tier], other_tier[by_tier], other_position[by_tier]
    first = np.searchsorted(other_tier, tier)
    met = np.searchsorted(other_tier, tier, side="right") - first
    itself = pc.fill_null(pc.index_in(ids, others), -1).to_numpy()
    width, step = len(others), max(1, CELLS // len(others))
    for low in range(0, len(ids), step):
        high = min(low + step, len(ids))
        start, end = np.searchsorted(app, (low, high))
        meetings, gaps = np.zeros((high - low) * width, np.int64), np.zeros((high - low) * width)
        total = np.cumsum(met[start:end])
        while start < end:
            done = total[-(end - start)] - met[start]
            stop = max(start + 1, end - len(total) + int(np.searchsorted(total, done + CELLS, side="right")))
            n = met[start:stop]
            at = np.arange(n.sum()) + np.repeat(first[start:stop] - np.cumsum(n) + n, n)
            cell = np.repeat((app[start:stop] - low) * width, n) + other[at]
            meetings += np.bincount(cell, minlength=len(meetings))
            gaps += np.bincount(cell, np.abs(np.repeat(position[start:stop], n) - other_position[at]), len(gaps))
            start = stop
        table = meetings.reshape(-1, width)
        own = itself[low:high]
        table[np.flatnonzero(own >= 0), own[own >= 0]] = 0
        least = np.partition(table, width - most, axis=1)[:, width - most] if most and most < width else np.zeros(high - low, np.int64)
        a, b = np.nonzero(table >= np.maximum(least, 1)[:, None])
        times = table[a, b]
        gap = gaps[a * width + b] / times
        if most:
            order = np.lexsort((b, gap, -times, a))
            order = order[np.arange(len(a)) - np.searchsorted(a, a) < most]
            a, b, times, gap = a[order], b[order], times[order], gap[order]
        yield ids.take(pa.array(a + low)), others.take(pa.array(b)), times, gap


def market_meetings(panel: DataFrame, block: int = BLOCK, most: int | None = None) -> DataFrame:
    """How often each app of a market stood in the same chart tier on the same day as another, and their mean distance.

    The apps of a market are dealt into blocks of about ``block``, and each task
    compares two blocks over all days, so it knows all meetings of its pairs.
    With ``most``, it passes on only the ``most`` apps of the other block that
    each app met most often, then the nearest, then by id: pairs, which grow
    with the square of the apps, are never shuffled.
    """
    days = chart_histories(panel)
    # One row for each market.
    blocks = F.broadcast(days.groupBy("store", "country").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))
    dealt = days.join(blocks, ["store", "country"]).withColumn("own", F.pmod(F.xxhash64("app_id"), F.col("blocks").cast("long")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["store", "country", "category", "app_id", "tiers", "positions"]
    # Aliases give each side columns of its own.
    sides = [dealt.select(*(F.col(c).alias(c) for c in columns), F.col("own").alias(x), every.alias(y)).groupBy("store", "country", "a", "b") for x, y in ("ab", "ba")]

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["app_id", "competitor_id", "meetings", "mean_gap"]
        found = [pa.table(dict(zip(names, map(pa.array, columns)))) for columns in block_meetings(left, right, most)] if len(left) and len(right) else []
        rows = pa.concat_tables(found) if found else pa.table({"app_id": pa.array([], pa.string()), "competitor_id": pa.array([], pa.string()), "meetings": pa.array([], pa.int64()), "mean_gap": pa.array([], pa.float64())})
        return pa.table({"store": pa.repeat(key[0], len(rows)), "country": pa.repeat(key[1], len(rows)), **{n: rows.column(n) for n in names}})

    return sides[0].cogroup(sides[1]).applyInArrow(compare, MEETINGS)


def chart_meetings(panel: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs of apps of a market that met in a chart tier, each once, with ``a`` before ``b``."""
    return market_meetings(panel, block).where("app_id < competitor_id").withColumnsRenamed({"app_id": "a", "competitor_id": "b"})


def suggest_competitors(panel: DataFrame, most: int = 5, block: int = BLOCK) -> DataFrame:
    """Up to ``most`` apps that each app meets most often, then those nearest to it, then by id."""
    order = Window.partitionBy("store", "country", "app_id").orderBy(F.desc("meetings"), "mean_gap", "competitor_id")
    placed = market_meetings(panel, block, most).withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return placed.select("store", "country", "app_id", "place", "competitor_id", "meetings", "mean_gap")


def category_competition(panel: DataFrame) -> DataFrame:
    """Per category, day and chart tier: its apps, their installs, and how concentrated these are.

    ``concentration`` is the sum of squared shares of installs: one over the
    number of apps where they are equal, 1 where one app has all. Each app
    counts once a day, at its best position.
    """
    place = F.struct((-F.col("position")).alias("place"), F.greatest("installs", F.lit(0.0)).alias("installs"))
    best = panel.where(F.col("position") >= 1).groupBy("category", "date", "app_id").agg(F.max(place).alias("best"))
    apps = best.select("category", "date", rank_band(-F.col("best.place")).alias("rank_band"), F.col("best.installs").alias("installs"))
    tiers = apps.groupBy("category", "date", "rank_band").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("installs").alias("installs"), F.sum(F.col("installs") * F.col("installs")).alias("squares")
    )
    return tiers.select(
        "category", "date", "rank_band", "apps", "installs",
        F.when(F.col("installs") > 0, F.col("squares") / (F.col("installs") * F.col("installs"))).alias("concentration"),
    )
