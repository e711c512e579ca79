"""Publishing lake tables in the catalog and querying them with SQL.

Tables are written as partitioned Parquet, then registered as external
catalog tables over their folders (one database per layer) and their
partition directories recovered, so analysts can query them by name and
partition filters prune directories. A rerun overwrites the table folders
rather than adding to them, and registers anew only tables that carry this
library's mark; a table of the same name that someone else made is an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions import DATA_TYPES
from medlake.plans.bronze import business_columns_by_type, wide_rows
from medlake.plans.gold import Star, failed_relationships, integrity_check, star_relationships
from medlake.plans.landing import Landing, data_records, header_map, valid_lines
from medlake.plans.silver import PARTITIONS, silver_tables
from medlake.session import work_dir
from medlake.sources.lake import write_table

# Table property that marks tables registered here.
MARK = "medlake.registered"


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def _make_way(spark: SparkSession, database: str, name: str) -> None:
    """Unregisters `database.name` if it was registered here; its files stay."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return
    marked = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").filter(F.col("key") == MARK)
    if marked.isEmpty():
        raise ValueError(f"table {database}.{name} exists and was not registered by this library")
    spark.sql(f"DROP TABLE `{database}`.`{name}`")


def register_table(
    spark: SparkSession, database: str, name: str, df: DataFrame, path: str, partition_by: list[str]
) -> str:
    """Registers the folder at `path` (written from `df`) as `database.name`
    and recovers its partitions. Returns the qualified name."""
    qualified = f"`{database}`.`{name}`"
    _make_way(spark, database, name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {qualified} ({cols}) USING parquet{parts} LOCATION '{path}' "
              f"TBLPROPERTIES ('{MARK}'='true')")
    if partition_by:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    return f"{database}.{name}"


def repair_partitions(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Makes partition folders added to existing tables visible to queries. Returns,
    per table, the partitions known before and after, and the rows a query now reads.
    A table without partitions is left alone and has 0 of them."""
    out = []
    for name in tables:
        qualified = f"`{database}`.`{name}`"
        if not is_partitioned(spark, qualified):
            out.append((name, 0, 0, spark.table(qualified).count()))
            continue
        before = spark.sql(f"SHOW PARTITIONS {qualified}").count()
        spark.catalog.recoverPartitions(qualified)
        after = spark.sql(f"SHOW PARTITIONS {qualified}").count()
        out.append((name, before, after, spark.table(qualified).count()))
    return spark.createDataFrame(
        out, "table_name string, partitions_before long, partitions_after long, row_count long"
    )


def is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(column.isPartition for column in spark.catalog.listColumns(table))


def sync_partitions(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Brings the catalog in line with the tables' folders: new partition folders are
    added and vanished ones dropped; no file changes. Returns, per table, both counts and the
    rows a query now reads. A table without partitions is left alone."""
    out = []
    for name in tables:
        qualified, added, removed = f"`{database}`.`{name}`", 0, 0
        if is_partitioned(spark, qualified):
            before = spark.sql(f"SHOW PARTITIONS {qualified}")
            spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
            after = spark.sql(f"SHOW PARTITIONS {qualified}")
            added, removed = after.subtract(before).count(), before.subtract(after).count()
        out.append((name, added, removed, spark.table(qualified).count()))
    return spark.createDataFrame(
        out, "table_name string, partitions_added long, partitions_removed long, row_count long"
    )


def partition_columns_of(spark: SparkSession, path: str) -> list[str]:
    """Partition column names of a table folder, from its `name=value` directories."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(root, True)
    prefix = root.toUri().getPath().rstrip("/") + "/"
    while it.hasNext():
        p = it.next().getPath()
        if p.getName().startswith(("_", ".")):
            continue
        rel = p.toUri().getPath()[len(prefix):].split("/")[:-1]
        return [seg.split("=", 1)[0] for seg in rel if "=" in seg]
    return []


def crawl(spark: SparkSession, path: str, database: str, table: str) -> DataFrame:
    """Registers an existing Parquet folder as `database.table` and returns its columns.

    The schema is merged across files and `name=value` directories become
    partition columns (recovered). For landed CSV files see `crawl_landed`.
    """
    ensure_database(spark, database)
    df = spark.read.option("mergeSchema", True).parquet(path)
    register_table(spark, database, table, df, path, partition_columns_of(spark, path))
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in spark.table(f"{database}.{table}").schema.fields],
        "column_name string, data_type string",
    )


def crawl_landed(land: Landing, database: str, root: str) -> DataFrame:
    """Registers the landed CSV files of each data type as one raw table and
    returns its columns: data_type, column_name, files, filled_values, column_type.

    Values are matched by header name, whatever a file's column order or case,
    and stay text, so codes keep their zeros. Files need not be valid.
    """
    spark = land.spark
    ensure_database(spark, database)
    every = land.listing.withColumn("valid", F.lit(True))
    columns = business_columns_by_type(every, land.lines)
    headers = header_map(land.lines).join(land.listing, "file_path")
    out = headers.select("data_type", "file_path", F.explode(F.array_distinct("names")).alias("column_name"))
    out = out.filter(F.col("column_name") != "").groupBy("data_type", "column_name").agg(F.count("*").alias("files"))
    filled = []
    for data_type in [t for t in DATA_TYPES if t in columns]:
        names = [c for c in columns[data_type] if c]
        rows = wide_rows(data_records(valid_lines(every, land.lines, data_type)), names).drop("file_path")
        registered = publish(spark, database, {data_type: rows}, root, {})[data_type]
        table = spark.table(registered)
        counts = table.agg(*[F.count(f"`{c}`").alias(c) for c in names])
        filled.append(counts.select(F.explode(F.array(*[
            F.struct(
                F.lit(data_type).alias("data_type"), F.lit(f.name).alias("column_name"),
                F.col(f"`{f.name}`").alias("filled_values"), F.lit(f.dataType.simpleString()).alias("column_type"),
            )
            for f in table.schema.fields
        ])).alias("_c")).select("_c.*"))
    return out.join(reduce(DataFrame.unionByName, filled), ["data_type", "column_name"])


def raw_table_crawl(spark: SparkSession, data_dir: str, database: str = "raw", root: str | None = None) -> DataFrame:
    """Makes the landed files queryable as one raw table per data type."""
    return crawl_landed(Landing.from_dir(spark, data_dir), database, root or work_dir(spark, "catalog"))


def publish(
    spark: SparkSession, database: str, tables: dict[str, DataFrame], root: str,
    partitions: dict[str, list[str]],
) -> dict[str, str]:
    """Writes and registers each table; returns name -> qualified catalog name."""
    ensure_database(spark, database)
    out = {}
    for name, df in tables.items():
        path = f"{root}/{database}/{name}"
        parts = partitions.get(name, [])
        write_table(df, path, parts)
        out[name] = register_table(spark, database, name, df, path, parts)
    return out


def partition_inventory(spark: SparkSession, registered: dict[str, str]) -> DataFrame:
    """Per registered table: partition columns, distinct partition tuples among
    its rows (a NULL counts as a value) and rows read through the catalog."""
    parts = []
    for name, qualified in registered.items():
        cols = PARTITIONS.get(name, [])
        t = spark.table(qualified)
        key = F.struct(*[F.col(c) for c in cols]) if cols else F.lit(0)
        parts.append(
            t.agg(F.count("*").alias("row_count"), F.count_distinct(key).alias("partition_count")).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("partition_columns"),
                "partition_count",
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_partition_inventory(
    spark: SparkSession, data_dir: str, database: str = "silver", root: str | None = None
) -> DataFrame:
    """Writes the five Silver tables in their layouts below `root` (a new folder by
    default), registers them in `database` and reports partitions and rows per table."""
    tables = {k: v for k, v in silver_tables(spark, data_dir).items() if v is not None}
    registered = publish(spark, database, tables, root or work_dir(spark, "catalog"), PARTITIONS)
    return partition_inventory(spark, registered)


# ----------------------------------------------------------------- Gold + SQL


def gold_frames(star: Star) -> dict[str, DataFrame]:
    return {
        "dim_patient": star.patients,
        "dim_provider": star.providers,
        "dim_diagnosis": star.diagnoses,
        "dim_date": star.dates,
        "fact_claims": star.fact_claims,
        "fact_prescriptions": star.fact_prescriptions,
        "patient_summary": star.summary,
    }


GOLD_PARTITIONS = {"fact_claims": ["claim_year"], "fact_prescriptions": ["prescription_year"]}


# The surrogate key of each Gold table.
GOLD_KEYS = {
    "dim_patient": "patient_key",
    "dim_provider": "provider_key",
    "dim_diagnosis": "diagnosis_key",
    "dim_date": "date_key",
    "fact_claims": "patient_key",
    "fact_prescriptions": "patient_key",
    "patient_summary": "patient_key",
}


def publish_gold(spark: SparkSession, star: Star, root: str, database: str = "gold") -> Star:
    """Publishes the seven Gold tables and returns a Star over them. The facts are
    built from the published dimensions, so each dimension is computed once."""
    parts: dict[str, DataFrame] = {}
    for names in (
        {"dim_patient": "patients", "dim_provider": "providers", "dim_diagnosis": "diagnoses", "dim_date": "dates"},
        {"fact_claims": "fact_claims", "fact_prescriptions": "fact_rx", "patient_summary": "summary"},
    ):
        frames = {table: df for table, df in gold_frames(star).items() if table in names}
        registered = publish(spark, database, frames, root, GOLD_PARTITIONS)
        parts |= {part: spark.table(registered[table]) for table, part in names.items()}
        star = Star(spark, star.tables, prebuilt=parts)
    return star


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct surrogate keys of each Gold table."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("row_count"), F.count_distinct(GOLD_KEYS[name]).alias("key_count")).select(
            F.lit(name).alias("table_name"), "row_count", "key_count"
        )
        for name, df in tables.items()
    ])


def gold_layer_publish(
    spark: SparkSession, data_dir: str, database: str = "gold", root: str | None = None
) -> DataFrame:
    """Builds, writes and registers the whole star schema for analysts and reports
    rows and distinct keys per table; a fact key without its dimension row fails the run."""
    star = publish_gold(spark, Star.from_dir(spark, data_dir), root or work_dir(spark, "catalog"), database)
    if failed := failed_relationships(integrity_check(star_relationships(star))):
        raise RuntimeError(f"referential integrity failed: {', '.join(failed)}")
    return table_counts({name: spark.table(f"{database}.{name}") for name in GOLD_KEYS})


# An analyst's question over the star schema: per state of residence and claim
# type, the patients with claims, claim rows, total and per-patient payment,
# and the share of claims starting on a weekend.
STATE_CLAIM_MIX_SQL = """
SELECT p.sp_state_code,
       f.claim_type,
       COUNT(DISTINCT f.desynpuf_id)                          AS patients,
       COUNT(*)                                               AS claim_rows,
       COALESCE(SUM(f.payment_amount), 0.0)                   AS total_payment,
       COALESCE(SUM(f.payment_amount), 0.0) / COUNT(DISTINCT f.desynpuf_id) AS payment_per_patient,
       AVG(CASE WHEN d.is_weekend THEN 1.0 ELSE 0.0 END)      AS weekend_share
FROM {db}.fact_claims f
JOIN {db}.dim_patient p ON f.patient_key = p.patient_key
LEFT JOIN {db}.dim_date d ON f.date_key = d.date_key
GROUP BY p.sp_state_code, f.claim_type
"""


def run_sql(spark: SparkSession, sql: str) -> DataFrame:
    """An analyst's SQL over the registered tables, planned by Catalyst."""
    return spark.sql(sql)


def ad_hoc_sql_over_gold(
    spark: SparkSession, data_dir: str, sql: str = STATE_CLAIM_MIX_SQL, database: str = "gold"
) -> DataFrame:
    """Publishes the Gold tables in `database` and answers an analyst's SQL over them
    (`{db}` in it stands for the database). On tables already published, use `run_sql`."""
    publish_gold(spark, Star.from_dir(spark, data_dir), work_dir(spark, "catalog"), database)
    return run_sql(spark, sql.replace("{db}", database))
