"""Catalog publishing, partition recovery, analyst SQL and the resumable refresh."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from medlake.plans import catalog, refresh
from medlake.plans.gold import Star
from medlake.plans.landing import Landing
from medlake.session import work_dir


def test_partition_inventory_is_stable(spark, tiny):
    a = sorted(map(tuple, catalog.silver_partition_inventory(spark, tiny).collect()))
    b = sorted(map(tuple, catalog.silver_partition_inventory(spark, tiny).collect()))
    assert a == b
    rows = {r[0]: r for r in a}
    assert rows["claims_unified"][1] == ["claim_year", "claim_type"]
    assert rows["beneficiary_clean"][3] == spark.read.parquet(f"{tiny}/bronze_beneficiary.parquet").count()


def test_sql_over_gold_matches_dataframe(spark, tiny):
    got = {(r.sp_state_code, r.claim_type): (r.patients, r.claim_rows)
           for r in catalog.ad_hoc_sql_over_gold(spark, tiny).collect()}
    s = Star.from_dir(spark, tiny)
    f = s.fact_claims.filter("patient_found").join(s.patients.select("patient_key", "sp_state_code"), "patient_key")
    want = {(r.sp_state_code, r.claim_type): (r.p, r.n) for r in
            f.groupBy("sp_state_code", "claim_type").agg(F.count_distinct("desynpuf_id").alias("p"),
                                                         F.count("*").alias("n")).collect()}
    assert got == want


def test_refresh_resumes_after_stop(spark, tiny):
    root = work_dir(spark, "test-refresh")
    try:
        refresh.refresh(spark, tiny, root, stop_after="silver")
        raise AssertionError("the refresh should have stopped")
    except refresh.RefreshStopped:
        pass
    resumed = sorted(map(tuple, refresh.refresh(spark, tiny, root).collect()))
    fresh = sorted(map(tuple, refresh.refresh(spark, tiny, work_dir(spark, "test-refresh")).collect()))
    assert resumed == fresh
    assert all(r[-1] for r in resumed)


def test_crawl_registers_partitioned_folder(spark, tiny):
    from medlake.plans import silver

    root = work_dir(spark, "test-crawl")
    silver.run_silver(spark, tiny, root)
    cols = {r.column_name: r.data_type for r in catalog.crawl(spark, f"{root}/claims_unified", "crawled", "claims").collect()}
    assert cols["claim_type"] == "string" and "payment_amount" in cols
    n = spark.table("crawled.claims").count()
    assert n == spark.read.parquet(f"{root}/claims_unified").count() > 0
    assert spark.table("crawled.claims").filter("claim_type = 'carrier'").count() > 0


def test_repair_shows_new_partition_folders(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2008), (2, 2009), (3, None)], "id int, year int")
    catalog.publish(spark, "grown", {"t": rows.filter("year = 2008")}, str(tmp_path), {"t": ["year"]})
    rows.filter("year is null or year = 2009").write.mode("append").partitionBy("year").parquet(f"{tmp_path}/grown/t")
    assert spark.table("grown.t").count() == 1
    for before in (1, 3):
        assert catalog.repair_partitions(spark, "grown", ["t"]).first() == ("t", before, 3, 3)


def test_tables_of_others_are_never_replaced(spark, tmp_path):
    catalog.ensure_database(spark, "shared")
    spark.sql(f"CREATE TABLE shared.theirs (id int) USING parquet LOCATION '{tmp_path}/theirs'")
    try:
        with pytest.raises(ValueError, match="not registered"):
            catalog.publish(spark, "shared", {"theirs": spark.range(3)}, str(tmp_path), {})
        assert spark.table("shared.theirs").columns == ["id"]
    finally:
        spark.sql("DROP TABLE shared.theirs")


def test_raw_tables_align_columns_by_name(spark, tmp_path):
    # made-up files: same columns in another order and case, a short row, a blank line
    files = {"a.csv": ["CODE,Name", "0389,x", "12,"], "b.csv": ["name,EXTRA, code", "y,1,0042", "z", " "]}
    paths = {f"landing/carrier/{n}": ls for n, ls in files.items()}
    listed = spark.createDataFrame([(p, "carrier") for p in paths], "file_path string, data_type string")
    lines = spark.createDataFrame(
        [(p, i, bytearray(x.encode())) for p, ls in paths.items() for i, x in enumerate(ls, 1)],
        "file_path string, line_no long, line binary",
    )
    for _ in range(2):
        got = catalog.crawl_landed(Landing(spark, listed, lines), "landed", str(tmp_path))
        assert sorted(map(tuple, got.collect())) == [
            ("carrier", "code", 2, 3, "string"), ("carrier", "extra", 1, 1, "string"), ("carrier", "name", 2, 3, "string"),
        ]
    assert {r[0] for r in spark.table("landed.carrier").select("code").collect()} == {"0389", "12", "0042", None}


def test_published_gold_has_whole_keys(spark, tiny):
    got = {r.table_name: r for r in catalog.gold_layer_publish(spark, tiny, database="gold_check").collect()}
    assert set(got) == set(catalog.GOLD_KEYS)
    for name in ("dim_patient", "dim_provider", "dim_diagnosis", "dim_date", "patient_summary"):
        assert got[name].row_count == got[name].key_count > 0
    assert got["fact_claims"].row_count == Star.from_dir(spark, tiny).claims.count()


def test_sync_adds_and_drops_partitions(spark, tmp_path):
    """Folders that came and went since registration, a NULL partition among them."""
    rows = spark.sql("SELECT * FROM VALUES (1, 2008), (2, 2009), (3, 2010), (4, NULL) AS t(n, year)")
    names = catalog.publish(
        spark, "sync_test", {"parts": rows.filter("year < 2010"), "whole": rows}, str(tmp_path), {"parts": ["year"]}
    )
    shutil.rmtree(tmp_path / "sync_test" / "parts" / "year=2008")
    later = rows.filter("year >= 2010 OR year IS NULL")
    later.write.mode("append").partitionBy("year").parquet(f"{tmp_path}/sync_test/parts")
    found = [tuple(r) for r in catalog.sync_partitions(spark, "sync_test", list(names)).collect()]
    assert found == [("parts", 2, 1, 3), ("whole", 0, 0, 4)]
    again = [tuple(r) for r in catalog.sync_partitions(spark, "sync_test", list(names)).collect()]
    assert again == [("parts", 0, 0, 3), ("whole", 0, 0, 4)]
    assert [r.partitions_after for r in catalog.repair_partitions(spark, "sync_test", list(names)).collect()] == [3, 0]
