"""Landing zones as real folders: `<root>/<data_type>/.../<file>` objects.

Spark's own file sources skip names that start with `_` or `.`, know one kind of
line end at a time and emit nothing for an empty file. Deliveries have all of
these, and validation must see them. So files are cut into byte ranges, and
tasks read the ranges themselves: a range owns the lines that begin in it and
reads on to the end of its last one. A file of any size is thus read by many
tasks. Counting lines first gives each range the number of its first line.

`landing_from_folder` gives the same two tables as a delivered listing
(`file_path`, `data_type`, `landed_at`) and line table (`file_path`,
`line_no`, `line`), so validation and Bronze jobs run unchanged on a folder.
Paths are reported relative to the folder's parent, e.g. `landing/inpatient/x.csv`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.session import checkpoint_root

RANGE_BYTES = 8 << 20
#: Bytes read at a time behind a range, to find the end of its last line.
AHEAD_BYTES = 1 << 16


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    scheme, _, rest = path.partition(":")
    if not rest or "/" in scheme or scheme == "file":
        local = rest if scheme == "file" else path
        return fs.LocalFileSystem(), "/" + local.lstrip("/")
    authority, _, inside = rest.lstrip("/").partition("/")
    system, base = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return system, f"{base.rstrip('/')}/{inside}"


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every object under `root` (recursively): path, file_path, data_type (the
    folder below the root), landed_at (modification time) and size_bytes.

    Only names, sizes and times are listed, with Hadoop's recursive listing."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    above = system.makeQualified(folder).getParent().toString().rstrip("/") + "/"
    found, rows = system.listFiles(folder, True), []
    while found.hasNext():
        status = found.next()
        rows.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    objects = spark.createDataFrame(rows, "path string, mtime long, size_bytes long")
    below = F.regexp_replace("path", "^" + re.escape(above), "")
    parts = F.split(below, "/")
    return objects.select(
        "path",
        below.alias("file_path"),
        F.when(F.size(parts) > 2, F.get(parts, F.lit(1))).alias("data_type"),
        F.timestamp_millis("mtime").alias("landed_at"),
        "size_bytes",
    )


def range_lines(path: str, start: int, end: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Bytes around a range, with begin and end of each line that starts in it.
    A line ends with \\n, \\r\\n or \\r; the last one of a file may lack its end."""
    system, inside = file_system(path)
    with system.open_input_file(inside) as file:
        origin = max(start - 1, 0)
        data = file.read_at(end - origin, origin)
        codes = np.frombuffer(data, np.uint8)
        before = np.concatenate([[0x0A], codes[:-1]])  # a file begins with a line
        begins = (before == 0x0A) | ((before == 0x0D) & (codes != 0x0A))
        begins[: start - origin] = False
        begins = np.flatnonzero(begins)
        if len(begins):
            last = int(begins[-1])
            while not re.search(rb"[\r\n]", memoryview(data)[last:]):
                more = file.read_at(AHEAD_BYTES, origin + len(data))
                if not more:
                    break
                last, data = len(data), data + more
    codes = np.frombuffer(data, np.uint8)
    stops = np.append(np.flatnonzero((codes == 0x0A) | (codes == 0x0D)), len(data))
    return data, begins, stops[np.searchsorted(stops, begins)]


def read_lines(objects: DataFrame) -> DataFrame:
    """Every line of the listed objects: file_path, line_no (from 1) and line
    (its bytes without the line end). An empty object has no lines."""
    checkpoint_root(objects.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(RANGE_BYTES).cast("long")))
    ranges = objects.where("size_bytes > 0").select("path", "file_path", "size_bytes", starts.alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("start") + RANGE_BYTES, "size_bytes")).repartition("path", "start")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in rows(batches):
            n = len(range_lines(r["path"], r["start"], r["end"])[1])
            yield pa.record_batch({c: [r[c]] for c in ("path", "file_path", "start", "end")} | {"n": [n]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in rows(batches):
            data, begins, ends = range_lines(r["path"], r["start"], r["end"])
            for a in range(0, len(begins), 10_000):
                lines = [data[i:j] for i, j in zip(begins[a : a + 10_000], ends[a : a + 10_000], strict=True)]
                numbers = np.arange(len(lines)) + r["before"] + a + 1
                yield pa.record_batch({"file_path": [r["file_path"]] * len(lines), "line_no": numbers, "line": pa.array(lines, pa.binary())})

    counted = ranges.mapInArrow(count, "path string, file_path string, start long, end long, n long")
    before = F.expr("coalesce(sum(n) over (partition by path order by start rows between unbounded preceding and 1 preceding), 0)")
    numbered = counted.withColumn("before", before).checkpoint().repartition("path", "start")
    return numbered.mapInArrow(read, "file_path string, line_no long, line binary")


def landing_from_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of a landing folder, shaped like a delivered listing and
    line table; the listing also has size_bytes."""
    objects = list_folder(spark, root)
    return objects.drop("path"), read_lines(objects)
