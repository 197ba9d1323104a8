"""Streaming sinks backed by plain Parquet tables, applying each batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from levyline.sources.blocks import (
    block_size,
    collect_block_ids,
    truncate_blocks,
    read_blocks,
    overwrite_blocks,
)
from levyline.sources.files import join_path, path_exists, read_text, write_text
from levyline.sources.tables import (
    create_empty_table,
    read_table,
    save_table,
    get_table_path,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

STAGING_FOLDER = "_staged"


@dataclass(frozen=True)
class StreamTable:
    """A sink table that stores current results at `<name>.parquet` in a stream's output folder.

    `merge` takes existing and incoming rows, and returns the rows that replace the existing ones.
    `block` maps the folder's `block_size` to a partition expression, so a batch reads and rewrites
    only the partitions (blocks) it affects. A small table without `block` is fully overwritten.
    """

    name: str
    schema: str
    merge: MergeFunction
    block: Callable[[int], Column] | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the full table, which is empty before the first batch."""
        if not path_exists(spark, get_table_path(folder, self.name)):
            return create_empty_table(spark, self.struct)
        return read_table(spark, folder, self.name, self.struct).select(
            *self.struct.names
        )

    def near(self, df: DataFrame, folder: str) -> DataFrame:
        """Read the existing rows that share a block with any row of `df`."""
        return self._saved(df.sparkSession, folder, self._blocks(df, folder))

    def add(self, df: DataFrame, batch_id: int, folder: str) -> None:
        """Merge a batch into the table idempotently.

        The merged result is staged and the batch id recorded before the table is modified. If the
        batch is replayed after a restart, the staged result is published without merging again.
        """
        spark = df.sparkSession
        staging_dir = join_path(folder, STAGING_FOLDER)
        marker_path = join_path(staging_dir, f"{self.name}.batch")
        marker_values = [
            int(value) for value in (read_text(spark, marker_path) or "").split()
        ]
        if marker_values[:1] != [batch_id]:
            marker_values = [batch_id, *self._blocks(df, folder)]
            merged = self.merge(self._saved(spark, folder, set(marker_values[1:])), df)
            save_table(merged.to(self.struct), staging_dir, self.name)
            write_text(spark, marker_path, " ".join(map(str, marker_values)))
        self._publish(
            read_table(spark, staging_dir, self.name, self.struct),
            set(marker_values[1:]),
            folder,
        )

    def _blocks(self, df: DataFrame, folder: str) -> set[int]:
        if self.block is None:
            return set()
        return collect_block_ids(df, self.block(block_size(df.sparkSession, folder)))

    def _saved(
        self, spark: SparkSession, folder: str, block_ids: set[int]
    ) -> DataFrame:
        if self.block is None:
            return self.read(spark, folder)
        return read_blocks(
            spark, get_table_path(folder, self.name), self.struct, block_ids
        )

    def _publish(
        self, staged: DataFrame, affected_block_ids: set[int], folder: str
    ) -> None:
        if self.block is None:
            save_table(staged, folder, self.name)
            return
        spark = staged.sparkSession
        path = get_table_path(folder, self.name)
        if not affected_block_ids and not path_exists(spark, join_path(path, "*=*")):
            # An empty table still needs a file so that readers can infer its schema.
            affected_block_ids = {0}
        overwrite_blocks(staged, path, self.block(block_size(spark, folder)))
        truncate_blocks(
            spark, path, self.struct, affected_block_ids - self._blocks(staged, folder)
        )


def make_aggregate_merge(aggregate: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Build a merge function that reaggregates the existing and incoming rows together.

    `aggregate` must accept its own output as input, as sums and latest-per-key do.
    """
    return lambda existing, incoming: aggregate(existing.unionByName(incoming))


def make_append_merge(key: str) -> MergeFunction:
    """Build a merge function that appends the rows of each new `key` once, ignoring redeliveries."""
    return lambda existing, incoming: existing.unionByName(
        deduplicate_new_rows(incoming, existing, key)
    )


def deduplicate_new_rows(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the distinct incoming rows whose `key` is not in `existing`.

    Each task deduplicates map-side, which limits the shuffle when rows are heavily duplicated.
    """
    return incoming.distinct().join(existing, key, "left_anti")
