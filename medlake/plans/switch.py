"""Gold tables that analysts see change together, in one step.

Each published table is a view over the segments in force (`sources/snapshots.py`).
All views ask one further view, `<database>_segments.in_force_<layout>`, for those
segments, and a query resolves it once. Altering it is one catalog operation, so a query sees
either all tables of the old build or all of the new. A query that has begun ends
on the old segments, which stay on storage. A job that stops on the way leaves the
old tables in force and is simply run again.

Only if the folder or the columns of a table change, the views themselves are
altered, one after another; each is whole before and after.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.plans.catalog import GOLD_KEYS, GOLD_PARTITIONS, ensure_database, gold_frames, register_table, table_counts
from medlake.plans.gold import Star, failed_relationships, integrity_check, star_relationships
from medlake.sources.snapshots import Snapshots

#: The part of a `Star` that each table is, dimensions first.
PARTS = {
    "dim_patient": "patients",
    "dim_provider": "providers",
    "dim_diagnosis": "diagnoses",
    "dim_date": "dates",
    "fact_claims": "fact_claims",
    "fact_prescriptions": "fact_rx",
    "patient_summary": "summary",
}


def _set_view(spark: SparkSession, name: str, query: str) -> None:
    # CREATE OR REPLACE would drop the view first, and queries would miss it.
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS {query}")


def publish_views(tables: Snapshots, database: str, names: list[str] = list(PARTS)) -> None:
    """Puts the snapshot's tables in force as views `database.<name>`. A query on them
    reads only the segments in force and the partitions it asks for."""
    spark, frames = tables.spark, {name: tables.read(name) for name in names}
    layout = [(tables.folder(n), df.schema.simpleString(), tables.partitions[n]) for n, df in frames.items()]
    mark, segments_db = hashlib.sha256(repr(layout).encode()).hexdigest()[:12], f"{database}_segments"
    for db in (database, segments_db):
        ensure_database(spark, db)
    for name, df in frames.items():
        source = f"{segments_db}.{name}_{mark}"
        if spark.catalog.tableExists(source):
            spark.catalog.recoverPartitions(source)
        else:
            columns = df.withColumn("segment", F.lit(""))
            parts = ["segment", *tables.partitions[name]]
            register_table(spark, segments_db, f"{name}_{mark}", columns, tables.folder(name), parts)
    in_force = f"{segments_db}.in_force_{mark}"
    lists = [f"array({', '.join(repr(s) for s in tables.segments[name])}) AS `{name}`" for name in names]
    _set_view(spark, in_force, f"SELECT {', '.join(lists)}")
    for name, df in frames.items():
        query = (
            f"SELECT {', '.join(f'`{c}`' for c in df.columns)} FROM {segments_db}.{name}_{mark} "
            f"WHERE array_contains((SELECT `{name}` FROM {in_force}), segment)"
        )
        view = f"{database}.{name}"
        if not spark.catalog.tableExists(view) or mark not in spark.sql(f"SHOW CREATE TABLE {view}").first()[0]:
            _set_view(spark, view, query)


def publish_build(tables: Snapshots, star: Star, database: str) -> None:
    """Builds all seven tables anew and switches `database` to them. Facts are built
    from the written dimensions; a key without its dimension row stops the switch."""
    written: dict[str, DataFrame] = {}
    for name, part in PARTS.items():
        written[part] = tables.replace(name, gold_frames(star)[name], GOLD_PARTITIONS.get(name, []))
        star = Star(star.spark, star.tables, prebuilt=written)
    if failed := failed_relationships(integrity_check(star_relationships(star))):
        raise RuntimeError(f"referential integrity failed: {', '.join(failed)}")
    tables.commit()
    publish_views(tables, database)


def published_state(spark: SparkSession, database: str) -> DataFrame:
    """Rows, distinct keys and keys without their dimension row for each table that
    `database` publishes at the time of the call, also if it is switched afterwards."""
    star = Star(spark, {}, prebuilt={part: spark.table(f"{database}.{name}") for name, part in PARTS.items()})
    summary = {"patient_summary.patient_key": (star.summary, "patient_key", star.patients, "patient_key")}
    orphans = integrity_check(star_relationships(star) | summary)
    by_table = orphans.groupBy(F.substring_index("relationship", ".", 1).alias("table_name")).agg(
        F.sum("orphan_keys").alias("orphan_keys")
    )
    counts = table_counts({name: spark.table(f"{database}.{name}") for name in GOLD_KEYS})
    return counts.join(by_table, "table_name", "left").fillna(0, ["orphan_keys"])
