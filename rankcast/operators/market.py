"""One market's chart rows joined to its traffic, cleaned into the daily panel.

The product's source query pairs every chart row of a store and country with
every traffic row of that country on equal app and day. Duplicates on either
side multiply the pairs, so a day's totals are ``chart rows x traffic sum``.
Instead of materialising that fan-out, the traffic side is pre-aggregated per
(country, app, day) and the chart side per panel key before the join: the sums
are identical, the shuffle carries one row per key, and a hot app never
multiplies rows.

Panel rules, in order: group pairs by (app, day, position, score, category),
dropping groups with a NULL key or NaN score; sum visits and installs (0 when
every value is NULL); a sum of exactly 0 is treated as missing; a missing
value is filled with the mean of that metric over all of the app's groups in
the market; rows still missing are dropped; rank and rating bands are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.bands import rank_band, rating_band
from rankcast.operators.util import broadcast_if_small, not_null

PANEL_KEY = ["app_id", "date", "position", "score", "category"]
MARKET = ["store", "country"]
PANEL_COLUMNS = PANEL_KEY + ["visits", "installs", "rank_band", "rating_band"]


def select_market_chart(chart: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """Chart rows of one store and country, compared exactly (``'BR'`` is not ``'br'``)."""
    return chart.where((F.col("store") == F.lit(store)) & (F.col("country") == F.lit(country)))


def select_market_traffic(traffic: DataFrame, country: str = "br") -> DataFrame:
    """Traffic rows of one country; traffic has no store column."""
    return traffic.where(F.col("country") == F.lit(country))


def load_market_rows(chart: DataFrame, traffic: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """Every pair of a market chart row and a traffic row of the same app and day."""
    c = select_market_chart(chart, store, country).select("app_id", "position", "country", "date", "score", "category")
    t = select_market_traffic(traffic, country).select("app_id", "date", "visits", "installs", "title")
    return c.join(t, ["app_id", "date"], "inner").select(
        "app_id", "position", "country", "date", "score", "category", "visits", "installs", "title"
    )


def _chart_groups(chart_rows: DataFrame, market: Sequence[str]) -> DataFrame:
    keys = list(market) + PANEL_KEY
    return (
        chart_rows.where(not_null(*keys) & ~F.isnan("score"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("chart_rows"))
    )


def _traffic_days(traffic_rows: DataFrame) -> DataFrame:
    return (
        traffic_rows.where(not_null("country", "app_id", "date"))
        .groupBy("country", "app_id", "date")
        .agg(
            F.sum("visits").alias("visits_sum"),
            F.sum("installs").alias("installs_sum"),
            F.count("visits").alias("visits_seen"),
            F.count("installs").alias("installs_seen"),
            F.count(F.lit(1)).alias("traffic_rows"),
        )
    )


def market_daily_totals(chart_rows: DataFrame, traffic_rows: DataFrame, market: Sequence[str] = MARKET) -> DataFrame:
    """Daily totals per market and panel key, with flags telling missing from zero.

    ``chart_rows`` must already be restricted to the markets wanted and carry
    the ``market`` columns; ``traffic_rows`` is joined on country, app and day.
    """
    groups = _chart_groups(chart_rows, market)
    days = _traffic_days(traffic_rows)
    joined = groups.join(days, ["country", "app_id", "date"], "inner")
    n = F.col("chart_rows")
    return joined.select(
        *market,
        *PANEL_KEY,
        (F.coalesce(F.col("visits_sum"), F.lit(0)) * n).cast("double").alias("visits"),
        (F.coalesce(F.col("installs_sum"), F.lit(0)) * n).cast("double").alias("installs"),
        (n * F.col("traffic_rows")).alias("pairs"),
        (F.col("visits_seen") == 0).alias("visits_all_null"),
        (F.col("installs_seen") == 0).alias("installs_all_null"),
    )


def daily_totals(chart: DataFrame, traffic: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """Visits and installs summed per (app, day, position, score, category) of one market."""
    totals = market_daily_totals(select_market_chart(chart, store, country), select_market_traffic(traffic, country))
    return totals.select(*PANEL_KEY, "visits", "installs", "pairs")


def _missing_metrics(totals: DataFrame) -> DataFrame:
    return totals.withColumn("visits", F.nullif(F.col("visits"), F.lit(0.0))).withColumn(
        "installs", F.nullif(F.col("installs"), F.lit(0.0))
    )


def app_means(chart: DataFrame, traffic: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """Per-app means of the non-missing daily totals, with day and missing counts."""
    totals = _missing_metrics(daily_totals(chart, traffic, store, country))
    return totals.groupBy("app_id").agg(
        F.avg("visits").alias("mean_visits"),
        F.avg("installs").alias("mean_installs"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("visits").isNull()).alias("missing_visits"),
        F.count_if(F.col("installs").isNull()).alias("missing_installs"),
    )


def fill_and_band(totals: DataFrame, app_key: Sequence[str] = ("store", "country", "app_id"), keep: Sequence[str] = ()) -> DataFrame:
    """Zero-to-missing, per-app mean fill, drop still-missing rows, add bands.

    The mean is taken over the app's whole history in its market (an
    unordered window), so later days count too. Extra columns in ``keep``
    are carried through.
    """
    w = Window.partitionBy(*app_key)
    z = _missing_metrics(totals)
    filled = z.select(
        *[c for c in z.columns if c not in ("visits", "installs")],
        F.col("visits").isNull().alias("visits_filled"),
        F.col("installs").isNull().alias("installs_filled"),
        F.coalesce(F.col("visits"), F.avg("visits").over(w)).alias("visits"),
        F.coalesce(F.col("installs"), F.avg("installs").over(w)).alias("installs"),
    )
    out = filled.where(F.col("visits").isNotNull() & F.col("installs").isNotNull())
    extra = [c for c in app_key if c not in PANEL_KEY]
    return out.select(
        *extra,
        *PANEL_KEY,
        "visits",
        "installs",
        rank_band("position").alias("rank_band"),
        rating_band("score").alias("rating_band"),
        *keep,
    )


def prepare_metrics(chart: DataFrame, traffic: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """The clean daily panel of one market."""
    totals = market_daily_totals(select_market_chart(chart, store, country), select_market_traffic(traffic, country))
    return fill_and_band(totals).select(*PANEL_COLUMNS)


def imputed_cells(chart: DataFrame, traffic: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """One row per panel value that came from the app mean instead of the day's total."""
    totals = market_daily_totals(select_market_chart(chart, store, country), select_market_traffic(traffic, country))
    panel = fill_and_band(
        totals, keep=("visits_filled", "installs_filled", "visits_all_null", "installs_all_null")
    )
    cells = panel.select(
        *PANEL_KEY,
        F.explode(
            F.array(
                F.struct(
                    F.lit("visits").alias("metric"),
                    F.col("visits_filled").alias("filled"),
                    F.col("visits_all_null").alias("all_null"),
                    F.col("visits").alias("filled_value"),
                ),
                F.struct(
                    F.lit("installs").alias("metric"),
                    F.col("installs_filled").alias("filled"),
                    F.col("installs_all_null").alias("all_null"),
                    F.col("installs").alias("filled_value"),
                ),
            )
        ).alias("cell"),
    ).where(F.col("cell.filled"))
    return cells.select(
        *PANEL_KEY,
        F.col("cell.metric").alias("metric"),
        F.when(F.col("cell.all_null"), F.lit("missing")).otherwise(F.lit("zero")).alias("reason"),
        F.col("cell.filled_value").alias("filled_value"),
    )


def excluded_apps(chart: DataFrame, traffic: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """Charted apps of the market that preparation drops entirely, with the reason."""
    market_chart = select_market_chart(chart, store, country)
    charted = market_chart.groupBy("app_id").agg(F.count(F.lit(1)).alias("chart_rows"))
    totals = daily_totals(chart, traffic, store, country)
    per_app = totals.groupBy("app_id").agg(
        F.max((F.col("installs") != 0).cast("int")).alias("any_installs"),
        F.max((F.col("visits") != 0).cast("int")).alias("any_visits"),
    )
    kept = prepare_metrics(chart, traffic, store, country).select("app_id").distinct()
    dropped = charted.join(kept, "app_id", "left_anti").join(per_app, "app_id", "left")
    reason = (
        F.when(F.col("any_installs").isNull(), F.lit("no_traffic_match"))
        .when(F.col("any_installs") == 0, F.lit("no_installs"))
        .when(F.col("any_visits") == 0, F.lit("no_visits"))
        .otherwise(F.lit("null_keys"))
    )
    return dropped.select("app_id", reason.alias("reason"), "chart_rows")


def duplicate_fanout_report(chart: DataFrame, traffic: DataFrame, store: str = "google", country: str = "br") -> DataFrame:
    """App-days with several chart rows, and the joined pairs they yield."""
    rows = select_market_chart(chart, store, country).where(F.col("date").isNotNull())
    keyed = rows.groupBy("app_id", "date", "position", "score", "category").agg(F.count(F.lit(1)).alias("n"))
    per_day = keyed.groupBy("app_id", "date").agg(
        F.sum("n").alias("chart_rows"), F.count(F.lit(1)).alias("distinct_keys")
    ).where(F.col("chart_rows") >= 2)
    traffic_days = (
        select_market_traffic(traffic, country)
        .where(F.col("date").isNotNull())
        .groupBy("app_id", "date")
        .agg(F.count(F.lit(1)).alias("traffic_rows"))
    )
    out = per_day.join(traffic_days, ["app_id", "date"], "left").withColumn(
        "traffic_rows", F.coalesce(F.col("traffic_rows"), F.lit(0).cast("long"))
    )
    return out.select(
        "app_id", "date", "chart_rows", "distinct_keys", "traffic_rows",
        (F.col("chart_rows") * F.col("traffic_rows")).alias("pairs"),
    )


def band_distribution(panel: DataFrame) -> DataFrame:
    """Panel rows, apps and installs per category, month, rank band and rating band."""
    return panel.groupBy(
        "category", F.trunc("date", "month").alias("month"), "rank_band", "rating_band"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("app_id").alias("apps"),
        F.sum("installs").alias("installs"),
    )


def active_markets(markets: DataFrame) -> DataFrame:
    """(store, country) of the active markets; a fixed, small list checked before broadcast."""
    return broadcast_if_small(markets.where(F.col("active")).select("store", "country").distinct(), 10_000)


def _all_market_totals(chart: DataFrame, traffic: DataFrame, markets: DataFrame) -> DataFrame:
    wanted = active_markets(markets)
    chart_rows = chart.join(wanted, ["store", "country"], "left_semi")
    traffic_rows = traffic.join(wanted.select("country").distinct(), ["country"], "left_semi")
    return market_daily_totals(chart_rows, traffic_rows)


def prepare_all_markets(chart: DataFrame, traffic: DataFrame, markets: DataFrame) -> DataFrame:
    """The panel of every active market in one job; means never cross markets."""
    return fill_and_band(_all_market_totals(chart, traffic, markets)).select(*MARKET, *PANEL_COLUMNS)


def panel_apps(chart: DataFrame, traffic: DataFrame, markets: DataFrame) -> DataFrame:
    """Each app with rows in the panel of an active market: (store, country, app_id).

    Preparation keeps all rows of an app that has any visits and any installs
    in the market, and none otherwise, so the panel itself is not needed.
    """
    totals = _missing_metrics(_all_market_totals(chart, traffic, markets))
    seen = totals.groupBy(*MARKET, "app_id").agg(F.count("visits").alias("visits"), F.count("installs").alias("installs"))
    return seen.where((F.col("visits") > 0) & (F.col("installs") > 0)).select(*MARKET, "app_id")
