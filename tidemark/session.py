"""Session-level helpers: shared scratch storage and size-checked broadcasts."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a lookup may have and still be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


class ScratchNotConfigured(RuntimeError):
    """Raised when a job needs shared scratch storage and none is configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged tables and streaming checkpoints live there, so that every
    executor sees them and a lost executor's work can be recomputed from a
    durable copy rather than from the whole lineage. Only a ``local[...]``
    session without a setting gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its local disk is shared by every task.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ScratchNotConfigured("set spark.checkpoint.dir to a folder shared by the cluster")
    return str(root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, anew in each call, since the
    files below a path can change. Beyond the bound the frame is returned
    unhinted, so the planner falls back to a shuffle join (and adaptive
    execution may still broadcast it from runtime sizes).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Spark hands rows to at most this many tasks as it reads them (its default). For more it sorts them first, and a large table spills.
MAX_UNSORTED_TASKS = 200


def unsorted_tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, but not so many that rows are sorted to deal them."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_UNSORTED_TASKS)


def deal(rows: DataFrame, column: str, at_least: int = 1) -> DataFrame:
    """Bring rows with the same ``column`` to one task, without a spill on the way.

    ``at_least`` is the number of tasks below which one would have more rows than its memory holds.
    """
    spark = rows.sparkSession
    tasks = max(unsorted_tasks(spark), at_least)
    # Without a number, adaptive execution joins small parts.
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(column) if tasks == wanted else rows.repartition(tasks, column)


# Folders of scratch tables written by this process that are still there, and the names of those in the catalog.
_scratch_tables: dict[str, str | None] = {}


def _new_scratch(spark: SparkSession, name: str, table: str | None = None) -> str:
    path = scratch_path(spark, name)
    if not _scratch_tables:
        atexit.register(_discard_all, spark)
    _scratch_tables[path] = table
    return path


def write_scratch(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet in a fresh folder under the checkpoint root; return the folder.

    The folder goes with :func:`discard_scratch`, or else when the process ends.
    """
    path = _new_scratch(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; callers pass only folders that they made themselves."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`write_scratch` made in this process; leave any other alone."""
    if path in _scratch_tables:
        if table := _scratch_tables.pop(path):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_folder(spark, path)


def _discard_all(spark: SparkSession) -> None:
    if spark.sparkContext._jsc is not None:
        for path in list(_scratch_tables):
            discard_scratch(spark, path)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage so that later steps (checks, several consumers) reuse
    one durable copy instead of recomputing the plan.
    """
    return spark.read.schema(df.schema).parquet(write_scratch(df, name))


def materialize_dealt(df: DataFrame, spark: SparkSession, name: str, column: str) -> DataFrame:
    """:func:`materialize` for rows that lie dealt by ``column``, which stay so.

    Joins, windows and groups of the copy by ``column`` move no row. Spark knows how rows
    are dealt in files only through its catalog, so the copy is an external table there.
    """
    table = f"scratch_{uuid.uuid4().hex}"
    path = _new_scratch(spark, name, table)
    df.write.option("path", path).bucketBy(unsorted_tasks(spark), column).saveAsTable(table, format="parquet")
    return spark.table(table)
