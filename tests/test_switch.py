"""Published Gold tables change all at once or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medlake.plans import catalog, switch
from medlake.plans.gold import Star
from medlake.sources import bronze
from medlake.sources.snapshots import Snapshots


def test_one_step_switches_all_tables(spark, tmp_path, odd, monkeypatch):
    rows = {kind: bronze(spark, odd, kind) for kind in Star.KINDS}
    early = {kind: df.filter("bronze_load_timestamp < '2010-01-01'") for kind, df in rows.items()}
    root, database = str(tmp_path), "switched"

    def state():
        return {r.table_name: tuple(r)[1:] for r in switch.published_state(spark, database).collect()}

    def wanted(star):
        return {r.table_name: (r.row_count, r.key_count, 0) for r in catalog.table_counts(catalog.gold_frames(star)).collect()}

    switch.publish_build(Snapshots(spark, root), Star(spark, early), database)
    old, begun = state(), spark.table(f"{database}.fact_claims").groupBy().count()
    assert old == wanted(Star(spark, early))

    # All tables are written, but the switch itself never comes.
    with monkeypatch.context() as patch:
        patch.setattr(switch, "publish_views", lambda *_: None)
        switch.publish_build(Snapshots(spark, root), Star(spark, rows), database)
    assert state() == old

    changed = []
    with monkeypatch.context() as patch:
        set_view = switch._set_view
        patch.setattr(switch, "_set_view", lambda s, name, query: (changed.append(name), set_view(s, name, query)))
        switch.publish_build(Snapshots(spark, root), Star(spark, rows), database)
    assert len(changed) == 1
    assert state() == wanted(Star(spark, rows)) != old
    assert begun.first()[0] == old["fact_claims"][0]

    # Another folder has other views, which take over the names.
    switch.publish_build(Snapshots(spark, f"{root}/other"), Star(spark, early), database)
    assert state() == old


def test_queries_read_only_segments_in_force(spark, tmp_path):
    tables = Snapshots(spark, str(tmp_path))
    for n in (3, 4):
        tables.replace("dim_patient", spark.range(n).withColumn("year", F.lit(n)), ["year"])
        tables.commit()
        switch.publish_views(tables, "pruned", ["dim_patient"])
    found = spark.table("pruned.dim_patient")
    assert found.count() == 4
    assert {path.split("segment=")[1].split("/")[0] for path in (
        r[0] for r in found.select(F.input_file_name()).distinct().collect()
    )} == set(tables.segments["dim_patient"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" not in plan


def test_key_without_dimension_row_stops_the_switch(spark, tmp_path, tiny, monkeypatch):
    monkeypatch.setattr(switch, "failed_relationships", lambda _: ["fact_claims.date_key"])
    tables = Snapshots(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="fact_claims.date_key"):
        switch.publish_build(tables, Star.from_dir(spark, tiny), "never_switched")
    assert Snapshots(spark, str(tmp_path)).number == 0
    assert not spark.catalog.databaseExists("never_switched")
