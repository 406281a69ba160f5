"""Streaming readers for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import TABLE_SCHEMAS


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in folder ``root``.

    The table may be a folder ``<root>/<name>.parquet/`` of files (the usual
    layout of a growing feed) or a single file of that name. Files are taken
    in modification-time order, so arrival order is preserved.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    # Spark's own file listing tells a single file from a folder on any file system.
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.option("recursiveFileLookup", "true").parquet(path)
