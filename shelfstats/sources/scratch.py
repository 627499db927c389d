"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, in one folder per Spark application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstats-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelfstats-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to avoid recomputation in plans that read it several times.

    Unlike a cache, the written table survives executor loss, and it still supports column pruning
    and predicate pushdown. It is read back with ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    metric_exprs = {f"value_{i}": expr for i, expr in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in metric_exprs]
