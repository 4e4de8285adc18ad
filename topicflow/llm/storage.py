"""Cut long query plans at tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicflow.session import checkpoint_root, work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder; survives lost executors."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    Unlike a checkpoint, the planner knows the size of such a table, so it broadcasts a
    small one in a join by itself and shuffles a large one.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
