"""Market analytics over the raw chart feed and the prepared panel."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows with mostly different keys that one task groups, at some 400 bytes of memory each.
GROUPED_ROWS = 500_000


def dealt_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with equal keys together, in more partitions the more rows there are.

    Grouping them then needs no more memory for larger tables. Without it, each
    task first groups all it reads, which frees nothing where keys hardly repeat.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(rows.count() / GROUPED_ROWS)), *keys)


def apps_per_market_day(chart: DataFrame, rsd: float = 0.01, exact_up_to: int = 200) -> DataFrame:
    """Distinct apps charted per store, country and day, estimated with HyperLogLog++.

    Days whose estimate is at most ``exact_up_to`` are recounted exactly from
    their distinct (day, app) pairs, so small charts get exact counts while
    large ones keep the one-pass sketch (relative error ``rsd``).
    """
    keys = ["store", "country", "date"]
    rows = chart.where(F.col("date").isNotNull()).select(*keys, "app_id")
    est = rows.groupBy(*keys).agg(
        F.approx_count_distinct("app_id", rsd).alias("approx"),
        F.count(F.lit(1)).alias("rows"),
    )
    small = est.where(F.col("approx") <= exact_up_to).select(*keys)
    exact = (
        rows.join(small, keys, "left_semi")
        .where(F.col("app_id").isNotNull())
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    out = est.join(exact, keys, "left")
    apps = F.when(F.col("approx") <= exact_up_to, F.coalesce(F.col("exact"), F.lit(0).cast("long"))).otherwise(F.col("approx"))
    return out.select(*keys, apps.alias("apps"), "rows")


def visit_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily visits and installs per category.

    Each value is an actual panel value whose rank is within ``1/accuracy``
    of the rows of the exact quantile's rank.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = panel.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("visits", probs, accuracy).alias("v"),
        F.percentile_approx("installs", probs, accuracy).alias("i"),
    )
    return agg.select(
        "category", "rows",
        F.col("v")[0].alias("visits_p50"), F.col("v")[1].alias("visits_p90"), F.col("v")[2].alias("visits_p99"),
        F.col("i")[0].alias("installs_p50"), F.col("i")[1].alias("installs_p90"), F.col("i")[2].alias("installs_p99"),
    )


def traffic_rank_association(panel: DataFrame) -> DataFrame:
    """Pearson correlation of log installs and log visits with log position, per category."""
    d = panel.where((F.col("position") >= 1) & (F.col("visits") > 0) & (F.col("installs") > 0)).select(
        "category",
        F.log(F.col("position").cast("double")).alias("lp"),
        F.log("installs").alias("li"),
        F.log("visits").alias("lv"),
    )
    agg = d.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.covar_pop("li", "lp").alias("ci"),
        F.covar_pop("lv", "lp").alias("cv"),
        F.var_pop("lp").alias("vp"),
        F.var_pop("li").alias("vi"),
        F.var_pop("lv").alias("vv"),
    )
    degenerate = (F.col("rows") < 2) | (F.col("vp") == 0)

    def corr(cov: str, var: str):
        value = F.col(cov) / F.sqrt(F.col(var) * F.col("vp"))
        return F.when(degenerate | (F.col(var) == 0), F.lit(None).cast("double")).otherwise(value)

    return agg.select("category", "rows", corr("ci", "vi").alias("corr_installs"), corr("cv", "vv").alias("corr_visits"))


def daily_chart_leaders(panel: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-ranked apps of each category chart per day.

    Each app keeps its smallest position of the day (ties: the row with the
    most installs). Apps are ordered by that position, then app id. The
    top-k filter lets Spark keep only ``top`` rows per group before the sort.
    """
    best = panel.groupBy("category", "date", "app_id").agg(
        F.min(
            F.struct(
                F.col("position"),
                (-F.col("installs")).alias("neg_installs"),
                F.col("visits"),
                F.col("installs"),
            )
        ).alias("b")
    )
    order = Window.partitionBy("category", "date").orderBy(F.col("b.position"), F.col("app_id"))
    ranked = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    return ranked.select(
        "category", "date", F.col("place").cast("int").alias("place"), "app_id",
        F.col("b.position").alias("position"), F.col("b.installs").alias("installs"), F.col("b.visits").alias("visits"),
    )


def chart_churn(chart: DataFrame) -> DataFrame:
    """Apps entering and leaving each chart from one day to the next, per market and category."""
    key = ["store", "country", "category", "date", "app_id"]
    members = (
        chart.where(F.col("date").isNotNull() & F.col("category").isNotNull() & (F.col("position") >= 1))
        .select(*key)
        .distinct()
    )
    today = members.withColumn("now", F.lit(True))
    yesterday = members.select(
        "store", "country", "category", F.date_add("date", 1).alias("date"), "app_id"
    ).withColumn("before", F.lit(True))
    both = today.join(yesterday, key, "full")
    per_day = both.groupBy("store", "country", "category", "date").agg(
        F.count_if(F.col("now").isNotNull()).alias("members"),
        F.count_if(F.col("now").isNotNull() & F.col("before").isNull()).alias("entered"),
        F.count_if(F.col("before").isNotNull() & F.col("now").isNull()).alias("left"),
        F.count_if(F.col("before").isNotNull()).alias("previous"),
    )
    return per_day.where((F.col("members") > 0) & (F.col("previous") > 0)).select(
        "store", "country", "category", "date", "members", "entered", "left"
    )


def _not_lower_trimmed(c: str):
    return F.col(c) != F.lower(F.trim(F.col(c)))


def _stack_rules(per_country: DataFrame, table: str, rules: list[str]) -> DataFrame:
    stacked = per_country.select(
        "country",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules])).alias("x"),
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "country", F.col("x.rule").alias("rule"), F.col("x.violations").alias("violations")
    )


def _beyond_first(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
    groups = dealt_by(df.select(*keys), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("country").agg(F.sum(F.col("n") - 1).alias(rule))


def source_quality_report(chart: DataFrame, traffic: DataFrame) -> DataFrame:
    """Raw rows breaking each data rule, per table, raw country value and rule."""
    chart_flags = {
        "null_date": F.col("date").isNull(),
        "null_category": F.col("category").isNull(),
        "null_position": F.col("position").isNull(),
        "position_below_1": F.col("position") < 1,
        "null_or_nan_score": F.col("score").isNull() | F.isnan("score"),
        "store_not_lower_trimmed": _not_lower_trimmed("store"),
        "country_not_lower_trimmed": _not_lower_trimmed("country"),
    }
    c_rows = chart.groupBy("country").agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in chart_flags.items()]
    )
    c_rep = _beyond_first(chart, chart.columns, "repeated_row")
    c_key = _beyond_first(chart, ["app_id", "date", "store", "country", "category"], "rescraped_key")
    c_all = c_rows.join(c_rep, "country", "full").join(c_key, "country", "full").na.fill(0)
    late = F.unix_micros(F.col("loaded_at")) > (
        F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")).cast("long") + 2
    ) * F.lit(86_400_000_000)
    traffic_flags = {
        "null_visits": F.col("visits").isNull(),
        "null_installs": F.col("installs").isNull(),
        "negative_count": (F.col("visits") < 0) | (F.col("installs") < 0),
        "installs_above_visits": F.col("installs") > F.col("visits"),
        "country_not_lower_trimmed": _not_lower_trimmed("country"),
        "late_row": late,
    }
    t_rows = traffic.groupBy("country").agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in traffic_flags.items()]
    )
    t_rep = _beyond_first(traffic, traffic.columns, "repeated_row")
    t_all = t_rows.join(t_rep, "country", "full").na.fill(0)
    out = _stack_rules(c_all, "chart_positions", list(chart_flags) + ["repeated_row", "rescraped_key"]).unionByName(
        _stack_rules(t_all, "channel_traffic", list(traffic_flags) + ["repeated_row"])
    )
    return out.where(F.col("violations") > 0).withColumn("violations", F.col("violations").cast("long"))


def install_conversion_by_band(panel: DataFrame) -> DataFrame:
    """Installs per visit of the prepared panel per category and rank band.

    Shows how page traffic turns into installs at each chart tier, the
    relation the what-if scenarios lean on when they raise both together.
    """
    agg = panel.groupBy("category", "rank_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("app_id").alias("apps"),
        F.sum("visits").alias("visits"),
        F.sum("installs").alias("installs"),
    )
    rate = F.when(F.col("visits") > 0, F.col("installs") / F.col("visits"))
    return agg.select("category", "rank_band", "rows", "apps", "visits", "installs", rate.alias("installs_per_visit"))


def channel_mix(traffic: DataFrame) -> DataFrame:
    """Each app's monthly visits and installs per country and channel, with the channel's shares.

    Exact repeats of re-delivered rows count once; rows with negative counts
    are left out; country is compared trimmed and in lower case, and a
    missing channel is reported as ``unknown``. Partial aggregation collapses
    a very popular app's rows on the map side, and the share window then
    covers at most a handful of channels per app and month.
    """
    negative = F.coalesce(F.col("visits") < 0, F.lit(False)) | F.coalesce(F.col("installs") < 0, F.lit(False))
    rows = dealt_by(traffic.where(F.col("date").isNotNull() & ~negative), traffic.columns).dropDuplicates()
    keyed = rows.select(
        F.lower(F.trim("country")).alias("country"),
        "app_id",
        F.trunc("date", "month").alias("month"),
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"),
        "visits",
        "installs",
    )
    per_channel = keyed.groupBy("country", "app_id", "month", "channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("visits"), F.lit(0).cast("long")).alias("visits"),
        F.coalesce(F.sum("installs"), F.lit(0).cast("long")).alias("installs"),
    )
    w = Window.partitionBy("country", "app_id", "month")

    def share(c: str):
        total = F.sum(c).over(w)
        return F.when(total > 0, F.col(c) / total)

    return per_channel.select(
        "country", "app_id", "month", "channel", "rows", "visits", "installs",
        share("visits").alias("visit_share"), share("installs").alias("install_share"),
    )


def rank_volatility(series: DataFrame, keys: tuple[str, ...] = ("app_id",), points: int = 7) -> DataFrame:
    """Spread of each app's daily rank over its trailing ``points`` charted days.

    The frame counts charted days, not calendar days, so a gap in the series
    does not empty the window; ``window_points`` tells how many days it held.
    """
    w = Window.partitionBy(*keys).orderBy("ds").rowsBetween(-(points - 1), 0)
    return series.select(
        *keys,
        "ds",
        "y",
        F.count(F.lit(1)).over(w).alias("window_points"),
        F.avg("y").over(w).alias("rolling_mean"),
        F.stddev_pop("y").over(w).alias("rolling_sd"),
        (F.max("y").over(w) - F.min("y").over(w)).alias("rolling_range"),
    )
