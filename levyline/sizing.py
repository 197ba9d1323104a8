"""Partition sizing that keeps per-task memory bounded as the tables grow.

A ledger row takes about ten bytes in a file or shuffle and ten times that in a sort or hash
table, so Spark's default partition sizes allow many millions of rows per task. Sizes are reduced
through Spark settings because explicit repartitioning would prevent skew join optimization.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from levyline.schema import TABLES
from levyline.session import settings_applied
from levyline.sources.files import get_total_size_bytes
from levyline.sources.scratch import checkpoint
from levyline.sources.tables import get_table_path

TASK_BYTES = 16 << 20

# Approximate maximum ratio of shuffle size to Parquet input size for a wide join or sort.
SHUFFLE_EXPANSION_FACTOR = 3

SIZE_SETTINGS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
]
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

EntryPoint = Callable[..., DataFrame]


def compute_task_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return settings that limit each task to about `TASK_BYTES`, or `{}` if the input fits in one.

    Smaller partition sizes or a higher partition count already set on the session are preserved.
    """
    input_bytes = get_total_size_bytes(
        spark, get_table_path(data_dir, "{" + ",".join(TABLES) + "}")
    )
    if input_bytes <= TASK_BYTES:
        return {}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    partition_sizes = {
        key: str(min(parse_bytes(spark.conf.get(key)), TASK_BYTES))
        for key in SIZE_SETTINGS
    }
    num_partitions = spark.conf.get(
        PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
    )
    return partition_sizes | {
        PARTITIONS_SETTING: str(
            max(
                int(num_partitions),
                SHUFFLE_EXPANSION_FACTOR * input_bytes // TASK_BYTES,
            )
        )
    }


def sized_job(job: EntryPoint) -> EntryPoint:
    """Wrap a job that saves its results so `compute_task_settings` applies only while it runs."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        with settings_applied(spark, compute_task_settings(spark, data_dir)):
            return job(spark, data_dir, *args, **kwargs)

    return wrapper


def sized_report(report: EntryPoint) -> EntryPoint:
    """Wrap a report to run eagerly on large inputs with `compute_task_settings`, keeping row order."""

    @wraps(report)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        settings = compute_task_settings(spark, data_dir)
        with settings_applied(spark, settings):
            report_df = report(spark, data_dir, *args, **kwargs)
            return checkpoint(report_df) if settings else report_df

    return wrapper
