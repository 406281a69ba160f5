"""Daily series stored by series: bucketed by their key, so that windows over them need no shuffle.

A table of daily rows is mostly read one series at a time, but arrives one day at a
time. Here each load becomes a segment, one partition of a table whose rows are bucketed
and sorted by series. Spark reads the same bucket of all segments in one task, so a window
over whole series starts without moving a row.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import unsorted_tasks
from tidemark.sources.versions import VersionedTables

_CONTENT = "name string, folder string, layout string, buckets int, segments array<string>, until date"
_SEGMENT = "_segment"


@dataclass(frozen=True)
class SeriesStore:
    """Daily rows with series key ``key`` and day ``date``, kept below the root of ``tables``.

    Spark knows buckets only through its catalog, so the rows are an external table there;
    a session whose catalog lacks it adds it. Readers see the segments that the published
    content names. A load that stops half way leaves a segment that nobody reads, and can
    simply be run again.
    """

    tables: VersionedTables
    key: str = "card_printing_key"
    date: str = "price_date"
    max_segments: int = 30

    def replace(self, rows: DataFrame, buckets: int | None = None, dealt: bool = False) -> None:
        """Store ``rows`` in place of all that is stored.

        ``buckets`` is also the number of tasks that later read the series (default: the
        session's number of shuffle partitions, 200 at most). A bucket should fit a task's memory.
        Rows that are ``dealt`` by the key already are written from where they lie.
        """
        buckets = buckets or unsorted_tasks(rows.sparkSession)
        name = f"series_{uuid.uuid4().hex}"
        folder, layout = f"{self.tables.root}/{name}", rows.schema.json()
        self._add(rows, Row(name=name, folder=folder, layout=layout, buckets=buckets, segments=[], until=None), dealt)

    def append(self, rows: DataFrame) -> int:
        """Add the rows of days after the last stored one; returns how many there were.

        Stored rows are not read, except that every ``max_segments`` loads the segments are
        joined into one.
        """
        stored = self._content()
        if stored is None:
            self.replace(rows.limit(0))
            stored = self._content()
        new = rows if stored.until is None else rows.where(F.col(self.date) > F.lit(stored.until))
        added = self._add(new, stored)
        if len(stored.segments) >= self.max_segments:
            self.replace(self.read(), stored.buckets)
        return added

    def loaded_until(self) -> dt.date | None:
        """The last stored day, or None without any."""
        stored = self._content()
        return None if stored is None else stored.until

    def read(self) -> DataFrame | None:
        """All stored rows, partitioned by series; None before the first load."""
        stored = self._content()
        if stored is None:
            return None
        self._register(stored)
        rows = self.tables.spark.table(stored.name)
        return rows.where(F.col(_SEGMENT).isin(stored.segments)).drop(_SEGMENT)

    def _content(self) -> Row | None:
        published = self.tables.read("content")
        return None if published is None else published.first()

    def _add(self, rows: DataFrame, stored: Row, dealt: bool = False) -> int:
        """Write ``rows`` as a new segment and publish it, unless it is empty and others are there."""
        spark, segment = self.tables.spark, uuid.uuid4().hex
        self._register(stored)
        # Dealt by key into as many tasks as buckets, each task writes one whole bucket.
        columns = [f.name for f in T.StructType.fromJson(json.loads(stored.layout))]
        segment_rows = rows.select(*columns, F.lit(segment).alias(_SEGMENT))
        if not dealt:
            segment_rows = segment_rows.repartition(stored.buckets, self.key)
        segment_rows.write.mode("append").insertInto(stored.name)
        written = spark.table(stored.name).where(F.col(_SEGMENT) == segment)
        added, last = written.agg(F.count("*"), F.max(self.date)).first()
        if added or not stored.segments:
            content = {**stored.asDict(), "segments": [*stored.segments, segment], "until": last or stored.until}
            row = spark.createDataFrame([tuple(content.values())], _CONTENT).coalesce(1)
            self.tables.publish([self.tables.write("content", row)])
        return added

    def _register(self, stored: Row) -> None:
        """Make the stored table and its segments known to this session's catalog."""
        spark = self.tables.spark
        if not spark.catalog.tableExists(stored.name):
            layout = T.StructType.fromJson(json.loads(stored.layout))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout)
            folder = stored.folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {stored.name} ({columns}, {_SEGMENT} string) USING parquet PARTITIONED BY ({_SEGMENT}) "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`, `{self.date}`) "
                f"INTO {stored.buckets} BUCKETS LOCATION '{folder}'"
            )
        if stored.segments:
            # Another session may have added segments since.
            spark.catalog.recoverPartitions(stored.name)
