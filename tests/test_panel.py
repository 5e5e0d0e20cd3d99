"""Market panel preparation on small hand-built rows with duplicates, NULLs and zeros."""

from __future__ import annotations

import pytest

from rankcast.operators import market
from tests.helpers import chart_rows, d, rows_of, traffic_rows

CHART = [
    ("a", "2024-01-01", "google", "br", 1, 4.0, "TOOLS"),
    ("a", "2024-01-02", "google", "br", 5, 3.0, "TOOLS"),
    ("a", "2024-01-03", "google", "br", 101, 2.5, "TOOLS"),
    ("a", "2024-01-03", "apple", "br", 7, 4.0, "TOOLS"),
    ("a", "2024-01-04", "google", "br", 9, None, "TOOLS"),
    ("a", "2024-01-05", "google", "br", 9, 4.0, "TOOLS"),
    ("b", "2024-01-01", "google", "br", 20, 4.5, "FINANCE"),
    ("c", "2024-01-01", "google", "br", 50, 3.5, "SHOPPING"),
    ("c", "2024-01-01", "google", "br", 50, 3.5, "SHOPPING"),
    # Odd spellings never match the market exactly.
    ("a", "2024-01-01", "Google", "br", 2, 4.0, "TOOLS"),
    ("a", "2024-01-01", "google", " br", 2, 4.0, "TOOLS"),
    # NaN score and NULL date are dropped before grouping.
    ("c", "2024-01-02", "google", "br", 40, float("nan"), "SHOPPING"),
    ("c", None, "google", "br", 40, 3.0, "SHOPPING"),
]

TRAFFIC = [
    ("a", "2024-01-01", "br", 60, 4, "A"),
    ("a", "2024-01-01", "br", 40, 6, "A"),
    ("a", "2024-01-02", "br", 0, None, "A"),
    ("a", "2024-01-03", "br", 201, 25, "A"),
    ("a", "2024-01-04", "br", 999, 999, "A"),
    ("a", "2024-01-05", "us", 7, 7, "A"),
    ("b", "2024-01-01", "br", 30, 0, "B"),
    ("c", "2024-01-01", "br", 10, 2, "C"),
    ("c", "2024-01-02", "br", 10, 2, "C"),
]


@pytest.fixture()
def inputs(spark):
    return chart_rows(spark, CHART), traffic_rows(spark, TRAFFIC)


def test_prepared_panel_hand_derived(inputs):
    chart, traffic = inputs
    got = rows_of(market.prepare_metrics(chart, traffic))
    want = [
        ("a", d("2024-01-01"), 1, 4.0, "TOOLS", 100.0, 10.0, "Top 1", "positiva"),
        ("a", d("2024-01-02"), 5, 3.0, "TOOLS", 150.5, 17.5, "Top 5", "neutra"),
        ("a", d("2024-01-03"), 101, 2.5, "TOOLS", 201.0, 25.0, "Top 200", "negativa"),
        ("c", d("2024-01-01"), 50, 3.5, "SHOPPING", 20.0, 4.0, "Top 50", "neutra"),
    ]
    assert got == sorted(want, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_daily_totals_keep_fanout_and_zero(inputs):
    chart, traffic = inputs
    got = {(r.app_id, str(r.date)): (r.visits, r.installs, r.pairs) for r in market.daily_totals(chart, traffic).collect()}
    assert got[("c", "2024-01-01")] == (20.0, 4.0, 2)
    assert got[("a", "2024-01-02")] == (0.0, 0.0, 1)
    assert got[("b", "2024-01-01")] == (30.0, 0.0, 1)
    assert ("a", "2024-01-04") not in got


def test_app_means_and_missing_counts(inputs):
    chart, traffic = inputs
    got = {r.app_id: r for r in market.app_means(chart, traffic).collect()}
    assert got["a"].mean_visits == pytest.approx(150.5)
    assert got["a"].mean_installs == pytest.approx(17.5)
    assert got["a"].missing_visits == 1 and got["a"].missing_installs == 1
    assert got["b"].mean_installs is None and got["b"].days == 1


def test_imputed_cells_reason(inputs):
    chart, traffic = inputs
    got = rows_of(market.imputed_cells(chart, traffic), "app_id", "metric", "reason", "filled_value")
    assert got == [("a", "installs", "missing", 17.5), ("a", "visits", "zero", 150.5)]


def test_excluded_apps_reason(inputs):
    chart, traffic = inputs
    got = rows_of(market.excluded_apps(chart, traffic))
    assert got == [("b", "no_installs", 1)]


def test_duplicate_fanout(inputs):
    chart, traffic = inputs
    got = rows_of(market.duplicate_fanout_report(chart, traffic))
    assert ("c", d("2024-01-01"), 2, 1, 1, 2) in got
    assert ("a", d("2024-01-03"), 1, 1, 1, 1) not in got


def test_all_markets_means_stay_within_market(spark, inputs):
    chart, traffic = inputs
    markets = spark.createDataFrame(
        [("google-br", "google", "br", "Brasil", 200, True), ("apple-br", "apple", "br", "Brasil", 200, True)],
        "market_id string, store string, country string, market_name string, chart_depth int, active boolean",
    )
    allp = market.prepare_all_markets(chart, traffic, markets)
    google = rows_of(allp.where("store = 'google' AND country = 'br'").drop("store", "country"))
    assert google == rows_of(market.prepare_metrics(chart, traffic))
    apple = rows_of(allp.where("store = 'apple'"), "app_id", "position", "visits", "installs")
    assert apple == [("a", 7, 201.0, 25.0)]
    assert rows_of(market.panel_apps(chart, traffic, markets)) == rows_of(allp.select("store", "country", "app_id").distinct())


def test_no_python_in_panel_plan(inputs, capsys):
    chart, traffic = inputs
    market.prepare_metrics(chart, traffic).explain("formatted")
    plan = capsys.readouterr().out
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
    assert not [n for n in python_nodes if n in plan]
