"""Past states of the rank series, chart meetings in blocks, and laws of the settled history."""

from __future__ import annotations

import datetime as dt

from helpers import rows_of
from pyspark.sql import functions as F

from rankcast.operators import competition, series


def test_meetings_do_not_depend_on_blocks(spark):
    day = dt.date(2025, 1, 1)
    rows = [("google", "br", c, day + dt.timedelta(days=i % 3), f"app{i % 40}", 101 + i % 37) for i in range(400) for c in ("game", "tool")]
    panel = spark.createDataFrame(rows, "store string, country string, category string, date date, app_id string, position int")
    whole = rows_of(competition.chart_meetings(panel, 1000))
    assert len(whole) == 40 * 39 // 2 and rows_of(competition.chart_meetings(panel, 7)) == whole


def test_tasks_pass_on_only_the_best_competitors_of_a_block(spark):
    day = dt.date(2025, 1, 1)
    # Made-up charts: 60 apps that share a tier on some of five days, at varied positions.
    rows = [("google", "br", c, day + dt.timedelta(days=k), f"app{i}", 101 + (i * 7 + k) % 53) for i in range(60) for k in range(5) for c in ("game", "tool") if (i + k) % 3]
    panel = spark.createDataFrame(rows, "store string, country string, category string, date date, app_id string, position int")
    passed = competition.market_meetings(panel, 60, 2)
    assert passed.groupBy("app_id").count().agg(F.max("count")).first()[0] <= 2 * 4
    pairs = competition.chart_meetings(panel).collect()
    want = []
    for app in {r[4] for r in rows}:
        met = sorted((-r.meetings, r.mean_gap, r.b if r.a == app else r.a) for r in pairs if app in (r.a, r.b))
        want += [("google", "br", app, place, other, -n, gap) for place, (n, gap, other) in enumerate(met[:2], 1)]
    found = rows_of(competition.suggest_competitors(panel, 2, 60))
    assert len(found) == 120 and found == sorted(want, key=lambda t: tuple((v is None, str(v)) for v in t))
