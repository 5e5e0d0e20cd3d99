from __future__ import annotations

from rankcast.operators import analytics


def test_tasks_group_no_more_rows_of_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(analytics, "GROUPED_ROWS", 100)
    rows = spark.range(5000).selectExpr("id % 2500 as id", "'br' as country")
    dealt = analytics.dealt_by(rows, rows.columns)
    assert dealt.rdd.getNumPartitions() == 50
    assert [tuple(r) for r in analytics._beyond_first(rows, rows.columns, "repeated").collect()] == [("br", 2500)]


def test_channel_mix_deals_out_rows_before_it_drops_repeats(spark, monkeypatch):
    monkeypatch.setattr(analytics, "GROUPED_ROWS", 10)
    columns = "app_id string, country string, date date, channel string, visits bigint, installs bigint"
    # Made-up traffic: 500 days of one app, each delivered twice.
    days = spark.range(1000).selectExpr("'a' as app_id", "'br' as country", "date_add(date'2024-01-01', int(id % 500)) as date", "'ads' as channel", "2L as visits", "1L as installs")
    mix = analytics.channel_mix(spark.createDataFrame(days.collect(), columns))
    assert "REPARTITION_BY_NUM" in mix._jdf.queryExecution().toString()
    assert mix.groupBy().sum("rows", "visits").first()[:] == (500, 1000)
