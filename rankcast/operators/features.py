"""Feature rows of the rank model: score, visits, installs and one-hot indicators.

The vocabulary of each encoded column is the sorted (binary string order)
set of values present in the panel. It is fitted once over all apps, saved
beside the model, and applied as ``<column>_<value>`` INT indicators, so
scoring encodes exactly as training did; a value outside the vocabulary
encodes as all zeros. The vocabulary is the only thing collected to the
driver: a few dozen category and band labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcast.functions.rounding import apply_uplift

ENCODED = ("category", "rank_band", "rating_band")
BASE_FEATURES = ("score", "visits", "installs")


def fit_vocabulary(panel: DataFrame, columns: Sequence[str] = ENCODED) -> DataFrame:
    """One row per (feature, value) with its ordinal, indicator column name and row count."""
    pairs = panel.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("fv")
    ).select("fv.feature", "fv.value").where(F.col("value").isNotNull())
    counted = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("feature").orderBy("value")
    return counted.select(
        "feature",
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("ordinal"),
        F.concat(F.col("feature"), F.lit("_"), F.col("value")).alias("column_name"),
        "rows",
    )


def vocabulary_lists(vocabulary: DataFrame, columns: Sequence[str] = ENCODED) -> dict[str, list[str]]:
    """The vocabulary as ``{feature: [values in ordinal order]}``."""
    rows = vocabulary.select("feature", "value", "ordinal").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["feature"], r["ordinal"])):
        out.setdefault(r["feature"], []).append(r["value"])
    return out


def indicator_names(vocab: Mapping[str, Sequence[str]], columns: Sequence[str] = ENCODED) -> list[str]:
    return [f"{c}_{v}" for c in columns for v in vocab.get(c, [])]


def one_hot(df: DataFrame, vocab: Mapping[str, Sequence[str]], columns: Sequence[str] = ENCODED, drop: bool = True) -> DataFrame:
    """Add one INT indicator per vocabulary value; unseen values and NULL give all zeros."""
    indicators = [
        F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}")
        for c in columns
        for v in vocab.get(c, [])
    ]
    kept = [c for c in df.columns if not (drop and c in columns)]
    return df.select(*kept, *indicators)


def build_features(panel: DataFrame, vocab: Mapping[str, Sequence[str]]) -> DataFrame:
    """Feature rows: app, day, position, score, visits, installs, then the indicators."""
    base = panel.select("app_id", "date", "position", "score", "visits", "installs", *ENCODED)
    return one_hot(base, vocab)


def feature_columns(vocab: Mapping[str, Sequence[str]], base: Sequence[str] = BASE_FEATURES) -> list[str]:
    """Model inputs in order: score, visits, installs, then indicators by encoded column."""
    return list(base) + indicator_names(vocab)


def scenario_rows(panel: DataFrame, vocab: Mapping[str, Sequence[str]], uplifts: Sequence[int]) -> DataFrame:
    """Each panel row once per uplift, traffic raised by it; indicators keep their values.

    The rank band is not recomputed: it describes the observed rank.
    """
    encoded = one_hot(panel.select("app_id", "date", "category", "position", "score", "visits", "installs", *ENCODED[1:]), vocab, drop=False)
    exploded = encoded.withColumn("uplift_pct", F.explode(F.array(*[F.lit(int(p)) for p in uplifts])))
    return exploded.withColumn("visits", apply_uplift("visits", F.col("uplift_pct"))).withColumn(
        "installs", apply_uplift("installs", F.col("uplift_pct"))
    )


def save_vocabulary(vocabulary: DataFrame, path: str) -> None:
    vocabulary.coalesce(1).write.mode("overwrite").parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
