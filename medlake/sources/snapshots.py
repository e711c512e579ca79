"""Tables that change together: segments on storage, named by snapshots.

Each table is a folder of segments, and a segment is never changed once written.
A snapshot is one small JSON file that names the segments of every table and the
loads taken in. Spark's committer puts that file in place in one step, so a reader
sees all tables of one snapshot; a job that stops before it leaves the old one
in force, and its segments are never read. One job at a time may write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medlake.sources.lake import write_table

SNAPSHOT = (
    "number long, segments map<string, array<string>>, schemas map<string, string>, "
    "partitions map<string, array<string>>, loads map<string, array<long>>"
)


class Snapshots:
    """The latest snapshot below `root`, and changes to it until `commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        try:
            last = spark.read.schema(SNAPSHOT).json(f"{root}/snapshots").orderBy("number", ascending=False).first()
        except AnalysisException:  # nothing was ever committed here
            last = None
        self.number = last.number if last else 0
        self.segments: dict[str, list[str]] = dict(last.segments) if last else {}
        self.schemas: dict[str, str] = dict(last.schemas) if last else {}
        self.partitions: dict[str, list[str]] = dict(last.partitions) if last else {}
        # Load times taken in, in microseconds, by kind of data.
        self.loads: dict[str, list[int]] = dict(last.loads) if last else {}

    def folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def read(self, name: str, segments: Sequence[str] | None = None) -> DataFrame | None:
        """The table, or only some of its segments; None when there is no such table."""
        if name not in self.segments:
            return None
        schema = StructType.fromJson(json.loads(self.schemas[name]))
        paths = [f"{self.folder(name)}/segment={s}" for s in segments or self.segments[name]]
        reader = self.spark.read.schema(schema).option("basePath", self.folder(name))
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> str:
        segment = f"s{self.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        write_table(rows, f"{self.folder(name)}/segment={segment}", partition_by)
        self.partitions[name] = list(partition_by)
        return segment

    def append(self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Adds `rows` as a segment and returns them as written. Columns new to the
        table are NULL in its earlier rows."""
        segment = self._write(name, rows, partition_by)
        known = json.loads(self.schemas[name])["fields"] if name in self.schemas else []
        names = {field["name"] for field in known}
        added = [field for field in rows.schema.jsonValue()["fields"] if field["name"] not in names]
        self.schemas[name] = json.dumps({"type": "struct", "fields": known + added})
        self.segments[name] = [*self.segments.get(name, []), segment]
        return self.read(name, [segment])

    def replace(self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Makes `rows`, which may be read from the table itself, its whole content."""
        segment = self._write(name, rows, partition_by)
        self.schemas[name] = rows.schema.json()
        self.segments[name] = [segment]
        return self.read(name)

    def commit(self) -> None:
        """Puts all changes in force at once."""
        self.number += 1
        row = (self.number, self.segments, self.schemas, self.partitions, self.loads)
        self.spark.createDataFrame([row], SNAPSHOT).coalesce(1).write.mode("append").json(f"{self.root}/snapshots")
