"""Parallelism heuristics based on Spark's size estimates. None of them triggers a job."""

from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_REPARTITION_BYTES = 2**18
# A task is not worth its overhead for less than 1/N of its capacity.
_MIN_WORK_PER_TASK = 16
_MAX_TASKS = 2**15
_UNKNOWN_BYTES = 2**50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. It is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def max_shuffle_tasks(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions in this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Estimate the task count that limits each task to ``max_per_task``, rounded up to full waves across the cores."""
    cores = spark.sparkContext.defaultParallelism
    waves = -(-total_work // (max_per_task * cores))
    return max(
        1,
        min(waves * cores, total_work * _MIN_WORK_PER_TASK // max_per_task, _MAX_TASKS),
    )


def estimate_num_tasks_by_size(df: DataFrame, bytes_per_task: int) -> int:
    """Apply :func:`estimate_num_tasks` to the input size, or use the session's shuffle partitions if it is unknown."""
    spark = df.sparkSession
    n_bytes = estimate_size_bytes(df)
    return (
        estimate_num_tasks(spark, n_bytes, bytes_per_task)
        if n_bytes < _UNKNOWN_BYTES
        else max_shuffle_tasks(spark)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input whose files are too small to occupy all cores. Use before expensive per-row work."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _MIN_REPARTITION_BYTES < estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES // 2
    )
    return df.repartition(cores) if is_small else df
