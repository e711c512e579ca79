"""Accounting for every landed line after a Bronze load.

Both sides are counted on their own: the landed lines by what became of their
content, and the written Bronze tables by the file each row names. A line that is
missing from Bronze, a row loaded twice or one that names the wrong file leaves a
difference, and the run fails with the files concerned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions import is_blank
from medlake.plans.bronze import AUDIT, load_landing, wide_rows
from medlake.plans.landing import Landing, data_records, valid_lines, valid_lines_of
from medlake.session import work_dir
from medlake.sources.landing import text
from medlake.sources.lake import write_and_read

# Files named in the error of a failed reconciliation.
NAMED_FILES = 20
COLUMNS = [
    "file_path", "data_type", "data_lines", "quarantined_lines", "blank_lines", "loaded_rows", "repeated_rows",
]


def _content(columns: list[str]) -> Column:
    """A digest of the business columns that tells NULLs in different columns apart."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])), 256)).alias("_content")


def repeated_lines(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per file: data lines whose content Bronze holds from another line.

    Lines are counted per file and content before the join, and Bronze has one row
    per content, so a line repeated many times stays one row. Both sides grow with the
    load, but Spark takes two columns of a wide table for small; the hint keeps it from
    gathering every digest in the driver for a broadcast."""
    columns = [c for c in bronze.columns if c not in AUDIT]
    landed = wide_rows(data_records(lines), columns).groupBy("file_path", _content(columns)).agg(F.count("*").alias("_n"))
    stored = bronze.groupBy(_content(columns)).agg(F.min("source_file").alias("_source"))
    others = F.col("_n") - F.when(F.col("_source") == F.col("file_path"), 1).otherwise(0)
    return landed.join(stored.hint("merge"), "_content").groupBy("file_path").agg(F.sum(others).alias("repeated_rows"))


def reconcile(land: Landing, loaded: dict[str, DataFrame]) -> DataFrame:
    """One row per landed file: what became of its data lines. `loaded` holds the
    written Bronze rows of this load by data type. Files of a data type that was
    not loaded, though valid, show a difference."""
    lines = valid_lines(land.report, land.lines)
    blank = lines.filter((F.col("line_no") > 1) & is_blank(text("line"))).groupBy("file_path").agg(
        F.count("*").alias("blank_lines")
    )
    out = land.report.select(
        "file_path", "data_type", F.col("row_count").alias("data_lines"),
        F.when(F.col("valid"), 0).otherwise(F.col("row_count")).alias("quarantined_lines"),
    ).join(blank, "file_path", "left")
    # a data type without any valid file has an empty load without business columns
    filled = {t: df for t, df in loaded.items() if set(df.columns) - set(AUDIT)}
    rows = [df.groupBy(F.col("source_file").alias("file_path")).agg(F.count("*").alias("loaded_rows"))
            for df in filled.values()]
    repeated = [repeated_lines(valid_lines_of(land.report, land.lines, t), df) for t, df in filled.items()]
    if filled:
        # a full join keeps rows that name a file nobody listed
        out = out.join(reduce(DataFrame.unionByName, rows), "file_path", "full")
        out = out.join(reduce(DataFrame.unionByName, repeated), "file_path", "left")
    else:
        out = out.withColumns({"loaded_rows": F.lit(0), "repeated_rows": F.lit(0)})
    return out.select(*COLUMNS[:2], *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COLUMNS[2:]])


def require_balance(counts: DataFrame) -> None:
    """Raises an error that names files whose lines don't add up."""
    accounted = sum((F.col(c) for c in COLUMNS[4:]), F.col("quarantined_lines"))
    wrong = counts.filter(F.col("data_lines") != accounted).orderBy("file_path").limit(NAMED_FILES).collect()
    if wrong:
        raise RuntimeError(f"landed lines unaccounted for in: {', '.join(r['file_path'] for r in wrong)}")


def bronze_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landing zone into Bronze and accounts for every landed line."""
    root = work_dir(spark, "lake")
    land = Landing.from_dir(spark, data_dir).materialize()
    _, loaded = load_landing(land, root, require_passed=False)
    counts = write_and_read(spark, reconcile(land, loaded), f"{root}/reconciliation")
    require_balance(counts)
    return counts
