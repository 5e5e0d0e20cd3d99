from __future__ import annotations

import datetime as dt
import glob
import os

from rankcast.sources.sinks import read_back, write_table
from rankcast.schemas import _schema

SCHEMA = _schema("day date, app_id string, visits bigint")


def _rows(days: int, apps: int, visits: int):
    start = dt.date(2024, 6, 1)
    return [(start + dt.timedelta(days=d), f"app{a}", visits) for d in range(days) for a in range(apps)]


def test_partitioned_write_gives_one_file_per_value(spark, scratch_dir):
    df = spark.createDataFrame(_rows(5, 40, 1), SCHEMA).repartition(6)
    path = scratch_dir + "/table"
    write_table(df, path, partition_by=("day",))
    folders = sorted(glob.glob(path + "/day=*"))
    assert len(folders) == 5
    for folder in folders:
        assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 1
    assert read_back(spark, path, SCHEMA).count() == 200


def test_overwrite_replaces_only_written_partitions(spark, scratch_dir):
    path = scratch_dir + "/table"
    write_table(spark.createDataFrame(_rows(3, 2, 1), SCHEMA), path, partition_by=("day",))
    newer = [r for r in _rows(3, 2, 7) if r[0] == dt.date(2024, 6, 2)]
    write_table(spark.createDataFrame(newer, SCHEMA), path, partition_by=("day",))
    got = {(r["day"].isoformat(), r["app_id"], r["visits"]) for r in read_back(spark, path, SCHEMA).collect()}
    assert got == {
        ("2024-06-01", "app0", 1), ("2024-06-01", "app1", 1),
        ("2024-06-02", "app0", 7), ("2024-06-02", "app1", 7),
        ("2024-06-03", "app0", 1), ("2024-06-03", "app1", 1),
    }
