"""Column types of landed CSV files, found from all values without loss.

A column gets the first type that holds every value of every file unchanged: date
(`yyyyMMdd`), bigint, decimal, else string. So `0389`, a code, stays text.

Each file has one small summary per column: which types fit all its values, and how
many digits they need before and after the point. Summaries merge in any order, so
files are summed up in parallel, and a file whose own type differs stands out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions import DATA_TYPES, parse_ymd
from medlake.plans.bronze import business_columns_by_type, wide_rows
from medlake.plans.catalog import publish
from medlake.plans.landing import Landing, data_records, valid_lines_of
from medlake.session import work_dir
from medlake.sources.lake import write_and_read

# Bits of the types that can hold a value.
DATE, BIGINT, DECIMAL = 1, 2, 4
DECIMAL_DIGITS = 38
# A number without needless signs, zeros or white space; a negative zero isn't one.
NUMBER = r"\A(?!-0(\.0+)?\z)-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def summarize(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per file and column: filled values, bits of the types that fit all of them,
    and the most digits before and after the point."""
    def summary(name: str) -> Column:
        value = F.col(f"`{name}`")
        number = value.rlike(NUMBER)
        fits = (
            F.when(parse_ymd(value).isNotNull(), DATE).otherwise(0)
            + F.when(number & value.try_cast("bigint").isNotNull() & ~value.contains("."), BIGINT).otherwise(0)
            + F.when(number, DECIMAL).otherwise(0)
        )
        whole = F.length(F.regexp_extract(value, r"\A-?0?([0-9]*)", 1))
        places = F.length(F.regexp_extract(value, r"\.([0-9]*)\z", 1))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("filled_values"),
            F.bit_and(F.when(value.isNotNull(), fits)).alias("fits"),
            F.max(F.when(number, whole)).alias("whole"),
            F.max(F.when(number, places)).alias("places"),
        )

    per_file = rows.groupBy("file_path").agg(F.array(*[summary(n) for n in names]).alias("_s"))
    return per_file.select("file_path", F.explode("_s").alias("_s")).select("file_path", "_s.*")


def type_name() -> Column:
    """The first type that fits a summary."""
    def fits(bit: int) -> Column:
        return F.col("fits").bitwiseAND(bit) != 0

    return (
        F.when(fits(DATE), "date").when(fits(BIGINT), "bigint")
        .when(fits(DECIMAL) & (F.col("whole") + F.col("places") <= DECIMAL_DIGITS), "decimal").otherwise("string")
    )


def column_types(summaries: DataFrame) -> DataFrame:
    """Per column: its type over all files, and how many files alone give another."""
    files = summaries.withColumn("_alone", type_name())
    merged = files.groupBy("column_name").agg(
        F.sum("filled_values").alias("filled_values"), F.bit_and("fits").alias("fits"),
        F.max("whole").alias("whole"), F.max("places").alias("places"),
    ).withColumn("type_name", type_name())
    alone = files.filter(F.col("filled_values") > 0).groupBy("column_name", F.col("_alone").alias("_type")).count()
    drift = merged.join(alone, "column_name").filter(F.col("_type") != F.col("type_name"))
    drift = drift.groupBy("column_name").agg(F.sum("count").alias("drift_files"))
    return merged.join(drift, "column_name", "left").select(
        "column_name", "type_name", "filled_values", F.coalesce("drift_files", F.lit(0)).cast("long").alias("drift_files"),
        "whole", "places",
    )


def typed(rows: DataFrame, types: DataFrame) -> DataFrame:
    """The rows with their columns cast; `types` has one row per column."""
    def cast(name: str, kind: str, whole: int, places: int) -> Column:
        value = F.col(f"`{name}`")
        if kind == "date":
            return parse_ymd(value)
        return value.cast(f"decimal({max(whole + places, 1)},{places})" if kind == "decimal" else kind)

    found = {r["column_name"]: cast(r["column_name"], r["type_name"], r["whole"], r["places"]) for r in types.collect()}
    return rows.select(*[found[c].alias(c) for c in rows.columns if c in found])


def crawl_typed(land: Landing, database: str, root: str) -> DataFrame:
    """Registers the landed CSV files of each data type as one typed table in
    `database`, and returns the type, filled values and drifting files per column.
    Files need not be valid."""
    spark, out = land.spark, []
    every = land.listing.withColumn("valid", F.lit(True))
    columns = business_columns_by_type(every, land.lines)
    for data_type in [t for t in DATA_TYPES if t in columns]:
        names = [c for c in columns[data_type] if c]
        rows = wide_rows(data_records(valid_lines_of(every, land.lines, data_type)), names)
        rows = write_and_read(spark, rows, f"{root}/text/{data_type}")
        types = write_and_read(spark, column_types(summarize(rows, names)), f"{root}/types/{data_type}")
        publish(spark, database, {data_type: typed(rows.drop("file_path"), types)}, root, {})
        out.append(types.select(F.lit(data_type).alias("data_type"), *types.columns[:4]))
    if not out:
        return spark.createDataFrame(
            [], "data_type string, column_name string, type_name string, filled_values long, drift_files long"
        )
    return reduce(DataFrame.unionByName, out)


def typed_raw_tables(spark: SparkSession, data_dir: str, database: str = "raw_typed") -> DataFrame:
    """Makes the landed files queryable as typed tables and reports drifting files."""
    return crawl_typed(Landing.from_dir(spark, data_dir), database, work_dir(spark, "catalog"))
