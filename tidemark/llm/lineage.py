"""Durable copies of small intermediate frames, and names for added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the cluster's shared checkpoint folder.

    Later steps read the copy, also after an executor is lost. Spark removes it
    when the frame is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = frame.sparkSession.sparkContext
    root = checkpoint_root(frame.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return frame.checkpoint()


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of frames that are no longer referenced.

    It notices them when the driver collects garbage. A driver whose executors do all the
    work seldom does, so the files of an iterative job would pile up until its end.
    """
    spark._jvm.System.gc()


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``frame`` has that name in either case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
