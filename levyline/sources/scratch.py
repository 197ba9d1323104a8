"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared folder set by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from levyline.sources.files import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for full copies of the ledger. The v2 writer delta-encodes increasing ids.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_root_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate results. It must be configured outside local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _scratch_root_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                configured_dir or _create_local_scratch_root(context.master)
            )
    return configured_dir or context.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return join_path(get_scratch_root(spark), f"{purpose}-{uuid4().hex}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder that is deleted when its `scratch_scope` or the application exits."""
    path = generate_scratch_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if scope := _scope.get():
        scope.callback(file_system.cancelDeleteOnExit, hadoop_path)
        scope.callback(file_system.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit. Results needed later must be saved elsewhere."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` and truncate lineage, so that later steps share one snapshot."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = join_path(create_scratch_folder(spark, purpose), "rows")
    rows.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _create_local_scratch_root(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="levyline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
