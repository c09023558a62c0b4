"""Checkpoint intermediate results to a shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gridcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/gridcast-{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse and truncate its lineage."""
    checkpoint_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # Remove upstream shuffle files now; otherwise they stay on disk until garbage collection triggers cleanup.
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute small aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return materialize(observed_df), observation.get


def without_size_estimate(
    rows: DataFrame, session: SparkSession | None = None
) -> DataFrame:
    """Recreate a DataFrame without the optimizer's size estimate, in its own session or the given one.

    A checkpoint retains its plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    A loop that joins its own result twice would double the number of digits in the estimate on every iteration,
    eventually running out of memory.
    """
    spark = session or rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )
