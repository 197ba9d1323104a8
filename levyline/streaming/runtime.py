"""Helpers for reading tables as file streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from levyline.operators.relational import get_source_size_bytes
from levyline.schema import Table
from levyline.session import settings_applied
from levyline.sources.blocks import MAX_BLOCKS, MIN_IDS_PER_BLOCK, init_block_size
from levyline.sources.files import join_path, is_folder
from levyline.sources.tables import (
    find_missing_columns,
    apply_defaults,
    resolve_output_folder,
    read_table,
    get_table_path,
)

# Spark may disable adaptive query execution for a stream, but batch joins need it to handle skew.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# A row takes about ten bytes of Parquet.
IDS_PER_INPUT_BYTE = 5


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and partitioning settings for a file stream.

    Without an `interval`, such as "1 minute", the stream processes the available files and stops.
    With one, it keeps polling until it is stopped.

    `ids_per_block` sets the id range of each output partition and applies only on the first run.
    The default scales with the initial input size and allows for about fifty times as many ids.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    ids_per_block: int | None = None


AVAILABLE_NOW = Pace()


def prepare_stream_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: str,
    table: Table,
    trigger_config: Pace,
) -> str:
    """Return a stream's output folder and initialize its block size, by default based on `table`."""
    folder = resolve_output_folder(spark, data_dir, output_dir, job)
    input_bytes = get_source_size_bytes(
        read_table(spark, data_dir, table.name, table.struct)
    )
    default_block_size = max(
        input_bytes * IDS_PER_INPUT_BYTE // MAX_BLOCKS, MIN_IDS_PER_BLOCK
    )
    init_block_size(spark, folder, trigger_config.ids_per_block or default_block_size)
    return folder


def read_stream(
    spark: SparkSession, folder: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read a table's files as a stream with its declared schema, regardless of file age."""
    path = get_table_path(folder, table.name)
    if not is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = get_table_path(folder, f"{{{table.name}}}")
    options = {
        "maxFilesPerTrigger": trigger_config.files_per_batch,
        "maxFileAge": "36500d",
    }
    stream = spark.readStream.schema(table.struct).options(**options).parquet(path)
    missing_columns = find_missing_columns(
        read_table(spark, folder, table.name, table.struct), table
    )
    return apply_defaults(stream, table, missing_columns)


def run_stream(
    stream: DataFrame,
    folder: str,
    trigger_config: Pace,
    save_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `save_batch` on each micro-batch until the query terminates.

    A restart may replay the last batch with the same id, so `save_batch` must be idempotent.
    """

    def save_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        with settings_applied(batch.sparkSession, BATCH_SETTINGS):
            save_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(save_batch_with_aqe)
        .option("checkpointLocation", join_path(folder, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to avoid recomputation within the context, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
