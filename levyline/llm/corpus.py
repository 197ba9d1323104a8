"""Helpers for running task code over the texts of a DataFrame in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levyline.llm.arrays import slice_by_size
from levyline.session import settings_applied
from levyline.sources.scratch import stash

# Batches of this size keep numpy's temporary arrays small enough to fit in the CPU cache.
MAX_BATCH_BYTES = 512 << 10

TASKS_PER_CORE = 16

# Composite key that distinguishes rows with the same id but different texts.
DOCUMENT_KEY = ["doc_id", "text_hash"]

MATERIALIZATION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Transferring a batch to Python holds several copies in memory, and the default size is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and the given expressions."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def file_order_keys(rows: DataFrame) -> list[Column]:
    """Return sort keys for the Parquet file order of `rows`; empty if there is no file metadata."""
    try:
        metadata = rows.metadataColumn("_metadata")
        keys = [F.length(metadata.file_name), metadata.file_name, metadata.row_index]
        rows.select(*keys)
    except AnalysisException:
        return []
    return keys


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with so few partitions that at least half the cores would be idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, "doc_id")
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def get_partition_count(
    rows: DataFrame, total_size: int | None, partition_size: int
) -> int:
    """Return the number of partitions needed to hold `total_size`, with at least one per core."""
    return max(
        -(-(total_size or 0) // partition_size),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def get_task_count(rows: DataFrame, n_partitions: int) -> int:
    """Return the task count: one per partition, capped by the session's shuffle parallelism."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        n_partitions,
        max(shuffle_partitions, TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
    )


def group_by_partition(rows: DataFrame, key: Column, n_partitions: int) -> GroupedData:
    """Group by `part` (`key` modulo `n_partitions`), assigning the groups to tasks round-robin."""
    keyed_df = rows.withColumn("part", F.pmod(key, F.lit(n_partitions)).cast("int"))
    return keyed_df.repartitionById(get_task_count(rows, n_partitions), "part").groupBy(
        "part"
    )


def count_text_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `limit` bytes in `column`, or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def map_texts(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `batch_fn` to small batches of `rows`. It must return the `schema` columns by name."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def settle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` with `stash` and clean up the shuffle files, which are no longer needed."""
    with settings_applied(rows.sparkSession, MATERIALIZATION_CONF):
        return stash(rows, purpose)
