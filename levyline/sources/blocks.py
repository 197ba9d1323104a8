"""Parquet tables partitioned by `block` for efficient lookups and small updates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levyline.functions.money import integer_divide
from levyline.sources.files import join_path, path_exists, read_text, write_text
from levyline.sources.tables import create_empty_table

BLOCK_COLUMN = "block"

# Consecutive IDs share a block. Block IDs wrap around to cap the number of partition directories.
MAX_BLOCKS = 1 << 16
MIN_IDS_PER_BLOCK = 1 << 13

BLOCK_SIZE_FILE = "_IDS_PER_BLOCK"


def id_block(key: str, ids_per_block: int) -> Column:
    """Compute a row's block from its ID. IDs increase over time, so recent rows span few blocks."""
    return F.pmod(integer_divide(key, F.lit(ids_per_block)), F.lit(MAX_BLOCKS)).cast(
        "int"
    )


def block_size(spark: SparkSession, folder: str) -> int:
    """Return the number of IDs per block for the tables in `folder`."""
    return int(
        read_text(spark, join_path(folder, BLOCK_SIZE_FILE)) or MIN_IDS_PER_BLOCK
    )


def init_block_size(spark: SparkSession, folder: str, ids_per_block: int) -> None:
    """Set the folder's `block_size` if unset. Changing it would break lookups of existing rows."""
    if not read_text(spark, join_path(folder, BLOCK_SIZE_FILE)):
        write_text(spark, join_path(folder, BLOCK_SIZE_FILE), str(ids_per_block))


def collect_block_ids(df: DataFrame, block_expr: Column) -> set[int]:
    return {block_id for (block_id,) in df.select(block_expr).distinct().collect()}


def read_blocks(
    spark: SparkSession, path: str, schema: StructType, block_ids: Collection[int]
) -> DataFrame:
    """Read the given blocks without listing or opening files in other partitions."""
    glob_pattern = join_path(
        path, f"{BLOCK_COLUMN}={{{','.join(map(str, sorted(block_ids)))}}}"
    )
    if not block_ids or not path_exists(spark, glob_pattern):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(glob_pattern)


def overwrite_blocks(df: DataFrame, path: str, block_expr: Column) -> None:
    """Overwrite only the block partitions that have rows in `df`."""
    # Rebalance so small blocks are written as one file and large ones are split across tasks.
    writer = (
        df.withColumn(BLOCK_COLUMN, block_expr)
        .hint("rebalance", BLOCK_COLUMN)
        .write.partitionBy(BLOCK_COLUMN)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def truncate_blocks(
    spark: SparkSession, path: str, schema: StructType, block_ids: Collection[int]
) -> None:
    for block_id in block_ids:
        create_empty_table(spark, schema).write.mode("overwrite").parquet(
            join_path(path, f"{BLOCK_COLUMN}={block_id}")
        )
