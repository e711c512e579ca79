"""Loads of one day add up, and a rerun of a load replaces only itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medlake.sources.lake import read_loads, write_load, write_table


def test_two_loads_on_one_day(spark, tmp_path):
    path, utc = f"{tmp_path}/bronze/carrier", dt.timezone.utc
    morning, evening = (dt.datetime(2011, 7, 1, hour, tzinfo=utc) for hour in (8, 18))

    def rows(*ids: str, **extra: str):
        frame = spark.createDataFrame([(i,) for i in ids], "clm_id string").withColumn(
            "bronze_load_date", F.lit(dt.date(2011, 7, 1))
        )
        return frame.withColumns({name: F.lit(value) for name, value in extra.items()})

    def loaded() -> list:
        return sorted(r.clm_id for r in read_loads(spark, path).collect())

    assert write_load(rows("1", "2"), path, morning).count() == 2
    write_load(rows("3", new_column="x"), path, evening)
    assert loaded() == ["1", "2", "3"]
    assert "new_column" in read_loads(spark, path).columns
    write_load(rows("1", "2"), path, morning)
    assert loaded() == ["1", "2", "3"]
    write_load(rows("1").limit(0), path, morning)
    assert loaded() == ["3"]


def test_tasks_write_their_own_rows(spark, tmp_path):
    """A table isn't shuffled just to be written."""
    write_table(spark.range(0, 100, 1, 4), str(tmp_path / "t"))
    files = spark.read.parquet(str(tmp_path / "t")).groupBy(F.input_file_name()).agg(F.min("id"), F.max("id"))
    assert sorted(tuple(r)[1:] for r in files.collect()) == [(0, 24), (25, 49), (50, 74), (75, 99)]
