"""Validation of landed CSV files, as one distributed pass over all files.

Each rule is an aggregation keyed by `file_path` over the landing lines, so
every file is checked in parallel and a very large file is split across many
tasks (partial aggregation), rather than reading files one by one.

- `file_stats`: one aggregation over all lines gives, per landed `*.csv` file
  (case-sensitive), its size, data rows, undecodable rows and header names.
- `header_check`: required header columns missing per file.
- `blank_counts` / `line_profile`: blank values per header column, from one
  more pass over the decodable data lines.
- `file_report`: one verdict per file with error and warning kinds.
- `dataset_status`: PASSED / FAILED / ERROR per data type.
- `failure_digest`: the first invalid files of each data type with their errors.
- `read_by_header`: valid files' data lines as (line, column name, value) cells,
  matched by header name so that files with reordered columns align.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.functions import DATA_TYPES, MIN_ROWS, REQUIRED_COLUMNS, is_blank
from medlake.sources.lake import write_and_read, write_table
from medlake.sources.landing import (
    header_names,
    is_utf8,
    landing_files,
    landing_lines,
    split_csv,
    split_plain,
    text,
)

# Files larger than this draw a warning.
LARGE_FILE_BYTES = 52_428_800
# Files smaller than this draw a warning.
SMALL_FILE_BYTES = 1_000
ID_COLUMN = "DESYNPUF_ID"
# Digest limits: files shown per data type and error kinds shown per file.
DIGEST_FILES, DIGEST_ERRORS = 5, 3


def _by_type(mapping: dict, default) -> Column:
    """A per-data-type constant (array or number) chosen by `data_type`."""
    out = None
    for t, v in mapping.items():
        val = F.array(*[F.lit(x) for x in v]) if isinstance(v, list) else F.lit(v)
        out = F.when(F.col("data_type") == t, val) if out is None else out.when(F.col("data_type") == t, val)
    return out.otherwise(default)


# ------------------------------------------------------------------- listing


def list_csv_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed objects whose name ends in `.csv`, with their byte size."""
    return file_stats(files, lines).select("file_path", "data_type", "size_bytes")


def header_check(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: header column count, first ten names, missing required names."""
    per_file = file_stats(listing.select("file_path", "data_type"), lines)
    return per_file.select(
        "file_path",
        "data_type",
        F.size("names").cast("int").alias("column_count"),
        F.slice("names", 1, 10).alias("first_columns"),
        "missing_columns",
    )


def line_profile(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: data rows, undecodable rows, blank values per header column."""
    per_file = file_stats(listing.select("file_path", "data_type"), lines)
    blanks = blank_counts(per_file, lines)
    return _with_null_counts(per_file, blanks).select(*PROFILE_COLUMNS)


PROFILE_COLUMNS = ["file_path", "row_count", "malformed_rows", "blank_id_rows", "null_counts"]


# ------------------------------------------------------ one pass per file


def file_stats(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed CSV file: data_type, size_bytes, row_count and
    malformed_rows from one count over all lines, and the names of its first line."""
    counts = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("size_bytes"),
        F.count_if(F.col("line_no") > 1).alias("row_count"),
        F.count_if((F.col("line_no") > 1) & ~is_utf8("line")).alias("malformed_rows"),
    )
    headers = lines.filter(F.col("line_no") == 1).groupBy("file_path").agg(F.max("line").alias("_header"))
    stats = counts.join(headers, "file_path", "left")
    # a listing that knows sizes counts line ends of any kind
    listed = F.col("size_bytes") if "size_bytes" in files.columns else F.lit(None).cast("long")
    csv = files.filter(F.col("file_path").endswith(".csv")).select("file_path", "data_type", listed.alias("_listed"))
    j = csv.join(stats, "file_path", "left")
    names = F.when(F.col("_header").isNull(), F.array().cast("array<string>")).otherwise(header_names(text("_header")))
    out = j.select(
        "file_path",
        "data_type",
        F.coalesce("_listed", "size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("malformed_rows", F.lit(0)).cast("long").alias("malformed_rows"),
        names.alias("names"),
    )
    required = _by_type(REQUIRED_COLUMNS, F.array().cast("array<string>"))
    return out.withColumn(
        "missing_columns", F.filter(required, lambda r: ~F.array_contains(F.col("names"), r))
    )


def blank_counts(per_file: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: blank values per header position, over all decodable data lines.

    Lines are counted by which positions are blank in them, and only those few
    patterns of a file are taken apart."""
    data = lines.filter((F.col("line_no") > 1) & is_utf8("line"))
    fields = split_plain(text("line"))
    blanks = F.filter(F.transform(fields, lambda x, i: F.when(is_blank(x), i)), lambda i: i.isNotNull())
    patterns = data.groupBy("file_path", blanks.alias("_blank")).agg(F.count("*").alias("_n"))
    blank_cells = patterns.select("file_path", F.explode("_blank").alias("_pos"), "_n")
    per_pos = blank_cells.groupBy("file_path", "_pos").agg(F.sum("_n").alias("_cnt"))
    names = per_file.select("file_path", F.size("names").alias("_n"))
    per_pos = per_pos.join(names, "file_path").filter(F.col("_pos") < F.col("_n"))
    return per_pos.groupBy("file_path").agg(F.collect_list(F.struct("_pos", "_cnt")).alias("_blanks"))


def _with_null_counts(per_file: DataFrame, blanks: DataFrame) -> DataFrame:
    """Names each blank position; repeated header names add up under one key,
    ordered by the name's first position."""
    out = per_file.join(blanks, "file_path", "left")
    named = F.transform(
        F.coalesce("_blanks", F.array().cast("array<struct<_pos:int,_cnt:bigint>>")),
        lambda b: F.struct(F.get(F.col("names"), b["_pos"]).alias("k"), b["_pos"].alias("p"), b["_cnt"].alias("c")),
    )
    keys = F.array_distinct(F.transform(F.array_sort(named, lambda x, y: x["p"] - y["p"]), lambda e: e["k"]))
    null_counts = F.map_from_arrays(
        keys,
        F.transform(keys, lambda k: F.aggregate(
            F.filter(named, lambda e: e["k"] == k), F.lit(0).cast("long"), lambda acc, e: acc + e["c"]
        )),
    )
    return out.select(
        *per_file.columns,
        F.coalesce(null_counts[ID_COLUMN], F.lit(0)).cast("long").alias("blank_id_rows"),
        null_counts.alias("null_counts"),
    )


# -------------------------------------------------------------------- report


def file_report(per_file: DataFrame) -> DataFrame:
    """One verdict per listed file: error kinds, warning kinds, size and rows.

    `per_file` carries the listing, header check and line profile columns."""
    j = per_file
    min_rows = _by_type(MIN_ROWS, F.lit(1))

    def kind(cond: Column, name: str) -> Column:
        return F.when(cond, F.lit(name))

    errors = F.array_compact(
        F.array(
            kind(F.size("missing_columns") > 0, "missing_columns"),
            kind(F.col("malformed_rows") > 0, "malformed_rows"),
            kind(F.col("row_count") < min_rows, "too_few_rows"),
            kind(F.col("blank_id_rows") > 0, "blank_ids"),
            kind(F.col("size_bytes") == 0, "empty_file"),
        )
    )
    warnings = F.array_compact(
        F.array(
            kind(F.col("size_bytes") < SMALL_FILE_BYTES, "small_file"),
            kind(F.col("size_bytes") > LARGE_FILE_BYTES, "large_file"),
        )
    )
    mb = F.round(F.col("size_bytes").cast("decimal(20,0)") / F.lit(1048576).cast("decimal(20,0)"), 2)
    return j.select(
        "file_path",
        "data_type",
        (F.size(errors) == 0).alias("valid"),
        errors.alias("errors"),
        warnings.alias("warnings"),
        "row_count",
        "size_bytes",
        mb.cast("double").alias("file_size_mb"),
        (F.col("size_bytes") > LARGE_FILE_BYTES).alias("is_large_file"),
    )


def dataset_status(report: DataFrame, spark: SparkSession) -> DataFrame:
    """PASSED (200), FAILED (400) or ERROR (500, no files) for each expected data type."""
    per_type = report.groupBy("data_type").agg(
        F.count("*").alias("files_validated"), F.count_if(~F.col("valid")).alias("failed_files")
    )
    expected = spark.createDataFrame([(t,) for t in DATA_TYPES], "data_type string")
    j = expected.join(per_type, "data_type", "left").select(
        "data_type",
        F.coalesce("files_validated", F.lit(0)).cast("long").alias("files_validated"),
        F.coalesce("failed_files", F.lit(0)).cast("long").alias("failed_files"),
    )
    status = (
        F.when(F.col("files_validated") == 0, "ERROR")
        .when(F.col("failed_files") > 0, "FAILED").otherwise("PASSED")
    )
    code = F.when(F.col("files_validated") == 0, 500).when(F.col("failed_files") > 0, 400).otherwise(200)
    return j.select("data_type", status.alias("validation_status"), code.cast("int").alias("status_code"),
                    "files_validated", "failed_files")


def failure_digest(report: DataFrame) -> DataFrame:
    """Per data type with invalid files: their count, the first five (by path)
    with their first three error kinds, and how many were left out."""
    failed = report.filter(~F.col("valid"))
    totals = failed.groupBy("data_type").agg(F.count("*").alias("failed_files"))
    w = Window.partitionBy("data_type").orderBy("file_path")
    first = failed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= DIGEST_FILES)
    shown = first.groupBy("data_type").agg(
        F.array_sort(
            F.collect_list(F.struct("_r", "file_path", F.array_join(F.slice("errors", 1, DIGEST_ERRORS), "; ").alias("_e")))
        ).alias("_s")
    )
    j = totals.join(shown, "data_type")
    return j.select(
        "data_type",
        "failed_files",
        F.transform("_s", lambda e: e["file_path"]).alias("shown_files"),
        F.transform("_s", lambda e: e["_e"]).alias("shown_errors"),
        (F.col("failed_files") - F.size("_s")).cast("long").alias("omitted_files"),
    )


def error_details(per_file: DataFrame, lines: DataFrame) -> DataFrame:
    """What exactly is wrong with each file: one row per missing column, per
    undecodable row, and per file for too few rows, blank ids and no content.

    `per_file` is as for `file_report`; `found` and `required` are row numbers
    for too_few_rows and percentages for blank_ids."""
    def finding(rows: DataFrame, error: str, column: Column | None = None, row_no: Column | None = None,
                found: Column | None = None, required: Column | None = None) -> DataFrame:
        none = F.lit(None)
        return rows.select(
            "file_path", "data_type", F.lit(error).alias("error"),
            (none if column is None else column).cast("string").alias("column_name"),
            (none if row_no is None else row_no).cast("long").alias("row_no"),
            (none if found is None else found).cast("double").alias("found"),
            (none if required is None else required).cast("double").alias("required"),
        )

    min_rows = _by_type(MIN_ROWS, F.lit(1))
    bad = lines.filter((F.col("line_no") > 1) & ~is_utf8("line")).select("file_path", "line_no")
    missing = per_file.select("file_path", "data_type", F.explode("missing_columns").alias("_name"))
    blank_share = F.col("blank_id_rows") * 100.0 / F.col("row_count")
    parts = [
        finding(missing, "missing_columns", column=F.col("_name")),
        finding(bad.join(per_file.select("file_path", "data_type"), "file_path"), "malformed_rows",
                row_no=F.col("line_no") - 1),
        finding(per_file.filter(F.col("row_count") < min_rows), "too_few_rows", found=F.col("row_count"),
                required=min_rows),
        finding(per_file.filter(F.col("blank_id_rows") > 0), "blank_ids", column=F.lit(ID_COLUMN),
                found=blank_share, required=F.lit(0)),
        finding(per_file.filter(F.col("size_bytes") == 0), "empty_file"),
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ reading cells


def valid_lines(report: DataFrame, lines: DataFrame, data_type: str | None = None) -> DataFrame:
    """Lines of files the report marks valid (optionally of one data type)."""
    ok = report.filter("valid")
    if data_type is not None:
        ok = ok.filter(F.col("data_type") == data_type)
    return lines.join(ok.select("file_path", "data_type"), "file_path")


def valid_lines_of(report: DataFrame, lines: DataFrame, data_type: str) -> DataFrame:
    """`valid_lines` of one data type, for a report that is stored: the first and last
    path of its files limit the scan, which skips the other types' lines."""
    ok = report.filter(F.col("valid") & (F.col("data_type") == data_type))
    first, last = ok.agg(F.min("file_path"), F.max("file_path")).first()
    return valid_lines(report, lines.filter(F.col("file_path").between(first, last)), data_type)


def header_map(lines: DataFrame) -> DataFrame:
    """Per file: lower-cased header names split as CSV (quote-aware)."""
    first = lines.filter(F.col("line_no") == 1)
    return first.select(
        "file_path",
        F.transform(header_names(text("line"), quoted=True), lambda x: F.lower(x)).alias("names"),
    )


def data_records(lines: DataFrame) -> DataFrame:
    """Valid-UTF-8, non-blank data lines with their CSV fields and the file's header."""
    hdr = header_map(lines)
    data = lines.filter((F.col("line_no") > 1) & is_utf8("line"))
    data = data.withColumn("_text", text("line")).filter(~is_blank("_text"))
    return data.join(hdr, "file_path").select(
        "file_path", "data_type", "line_no", "names", split_csv(F.col("_text")).alias("fields")
    )


def read_by_header(records: DataFrame) -> DataFrame:
    """One (file, line, column name, value) cell per data line and header name."""
    cells = records.select(
        "file_path",
        "line_no",
        F.explode(
            F.transform(
                "names",
                lambda n, i: F.struct(
                    n.alias("column_name"),
                    F.when(i < F.size("fields"), F.get(F.col("fields"), i)).alias("value"),
                ),
            )
        ).alias("_c"),
    )
    return cells.select(
        "file_path", "line_no", "_c.column_name",
        F.when(F.col("_c.value") != "", F.col("_c.value")).alias("value"),
    )


# ------------------------------------------------------ jobs over a data folder


class Landing:
    """The validation plans over one landing zone, shared by the reports."""

    def __init__(self, spark: SparkSession, files: DataFrame, lines: DataFrame):
        """The per-file table (one row per file: sizes, counts, header) is
        built by one aggregation over the lines and kept with a reliable
        checkpoint, so the listing, header check, profile and report all share
        it and the lines are read once more only, for the blank-value profile."""
        self.spark = spark
        self.files = files
        self.lines = lines
        per_file = file_stats(files, lines).checkpoint()
        full = _with_null_counts(per_file, blank_counts(per_file, lines))
        self.per_file = per_file
        self.listing = per_file.select("file_path", "data_type", "size_bytes")
        self.checks = per_file.select(
            "file_path",
            "data_type",
            F.size("names").cast("int").alias("column_count"),
            F.slice("names", 1, 10).alias("first_columns"),
            "missing_columns",
        )
        self.profile = full.select(*PROFILE_COLUMNS)
        self.full = full
        self.report = file_report(full)

    def materialize(self) -> "Landing":
        """Computes the per-file report once and keeps it (reliable checkpoint),
        for jobs that consult it several times, such as one load per data type."""
        self.report = self.report.checkpoint()
        return self

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Landing":
        """Validation over a folder of landed objects (`<root>/<data_type>/.../<name>`)."""
        from medlake.sources.folder import landing_from_folder

        files, lines = landing_from_folder(spark, root)
        return cls(spark, files, lines)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Landing":
        return cls(spark, landing_files(spark, data_dir), landing_lines(spark, data_dir))


def validate_folder(spark: SparkSession, root: str, results: str) -> DataFrame:
    """Validates every CSV file below `root` and returns one verdict per file.

    Verdicts and the status of each data type are kept in the tables `files`
    and `status` below `results`, for the steps that load or reject the delivery."""
    report = write_and_read(spark, Landing.from_folder(spark, root).report, f"{results}/files")
    write_table(dataset_status(report, spark), f"{results}/status")
    return report.select("file_path", "data_type", "valid", "errors", "warnings", "row_count", "size_bytes")


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing.from_dir(spark, data_dir).listing


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing.from_dir(spark, data_dir).checks


def landing_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing.from_dir(spark, data_dir).profile


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing.from_dir(spark, data_dir).report


def landing_error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding behind the errors of the file report, for whoever delivered the files."""
    land = Landing.from_dir(spark, data_dir)
    return error_details(land.full, land.lines)


def landing_dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_status(Landing.from_dir(spark, data_dir).report, spark)


def landing_failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_digest(Landing.from_dir(spark, data_dir).report)


def landing_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing.from_dir(spark, data_dir)
    return read_by_header(data_records(valid_lines(land.report, land.lines)))
