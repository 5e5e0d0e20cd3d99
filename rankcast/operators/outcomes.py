"""What happened to apps after a traffic campaign, and after they entered a chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.bands import rank_band
from rankcast.operators.market import MARKET, active_markets

CHART = [*MARKET, "category"]


def _mean_rank(first: Column, last: Column) -> Column:
    """Mean position over the ranked days from ``first`` to ``last``, NULL without any."""
    inside = F.filter("ranks", lambda r: r["date"].between(first, last))
    total = F.aggregate(inside, F.lit(0).cast("long"), lambda a, r: a + r["position"])
    return F.when(F.size(inside) > 0, total / F.size(inside))


def campaign_results(chart: DataFrame, traffic: DataFrame, markets: DataFrame, days: int = 7) -> DataFrame:
    """Each campaign's traffic, and the app's mean daily rank ``days`` days before, during and after it.

    ``chart`` and ``traffic`` hold usable rows. Traffic rows that are equal
    throughout count once. An app's ranks travel as one array for each market, a
    value a day, so an app with many campaigns does not multiply its chart rows.
    """
    campaigns = (
        traffic.distinct()
        .withColumn("campaign", F.trim("campaign"))
        .where(F.col("campaign") != "")
        .groupBy("country", "app_id", "campaign")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.sum("visits").alias("visits"), F.sum("installs").alias("installs"))
    )
    daily = chart.join(active_markets(markets), MARKET, "left_semi").groupBy(*MARKET, "app_id", "date").agg(F.min("position").alias("position"))
    ranks = daily.groupBy(*MARKET, "app_id").agg(F.collect_list(F.struct("date", "position")).alias("ranks"))
    first, last = F.col("first_day"), F.col("last_day")
    return campaigns.join(ranks, ["country", "app_id"]).select(
        *MARKET, "app_id", "campaign", "first_day", "last_day", "visits", "installs",
        _mean_rank(F.date_sub(first, days), F.date_sub(first, 1)).alias("rank_before"),
        _mean_rank(first, last).alias("rank_during"),
        _mean_rank(F.date_add(last, 1), F.date_add(last, days)).alias("rank_after"),
    )


def new_entry_outlook(chart: DataFrame, markets: DataFrame, days: int = 10) -> DataFrame:
    """How many apps new in a chart were still there on each of the next ``days`` days, and their median position.

    ``chart`` holds usable rows. An entry is an app's first day in a chart that
    is older than that day. Days on which the market was not scraped are left out.
    """
    rows = chart.join(active_markets(markets), MARKET, "left_semi")
    daily = rows.groupBy(*CHART, "app_id", "date").agg(F.min("position").alias("position"))
    entered = F.min("date").over(Window.partitionBy(*CHART, "app_id"))
    early = daily.withColumn("entered", entered).where(F.col("date") <= F.date_add("entered", days))
    # One row for each app and chart, with its position by the number of days since it entered.
    places = F.map_from_entries(F.collect_list(F.struct(F.date_diff("date", "entered"), "position")))
    entries = early.groupBy(*CHART, "app_id", "entered").agg(places.alias("places"))
    opened = entries.groupBy(*CHART).agg(F.min("entered").alias("opened"))
    new = entries.join(opened, CHART).where(F.col("entered") > F.col("opened"))
    after = new.select(*CHART, "entered", "places", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day"))
    scraped = daily.select(*MARKET, "date").distinct()
    counted = after.withColumn("date", F.date_add("entered", F.col("day"))).join(scraped, [*MARKET, "date"], "left_semi")
    position = F.try_element_at("places", "day")
    return counted.groupBy(*CHART, rank_band(F.try_element_at("places", F.lit(0))).alias("entry_band"), "day").agg(
        F.count(F.lit(1)).alias("entrants"), F.count(position).alias("charted"), F.median(position).alias("median_position")
    )
