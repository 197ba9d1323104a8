"""Tokenise a corpus into compact binary files that can be read back with only numpy.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, so that common
tokens take one byte. The ranks are encoded with Stream VByte. All numbers are little-endian.

- `ranks.bin`: the token id for each rank, as uint32. It is written last, as the success marker.
- `tokens-<start>.svb`: a shard of complete documents, named by its global token offset.
  It contains `MAGIC`; the start offset, document count and token count as int64; one array each
  of document ids (int64), token counts (uint32) and null-id flags (uint8);
  the control bytes; and the data bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyline.llm import stream_vbyte
from levyline.llm.arrays import (
    binary_array,
    slice_by_size,
    list_array,
    lengths_to_offsets,
)
from levyline.llm.corpus import (
    select_id_and_text,
    get_partition_count,
    split_batches,
    settle,
    get_task_count,
    count_text_bytes,
    text_hash,
)
from levyline.llm.tokenizing import BulkTokenizer
from levyline.sources.files import join_path, list_folder, resolve_hadoop_path

MAGIC = b"SVBTOK01"
RANKS_FILE = "ranks.bin"

# Approximate text size a task tokenises at once. Larger values mean fewer distinct words per byte.
PART_BYTES = 40 << 20
SHARD_BYTES = 4 << 20
TOKENS_PER_BATCH = 1 << 18

STAGED_SHARD_SCHEMA = """part int, start_in_part long, n_tokens long, doc_ids array<long>,
    lengths array<long>, ids binary, seen_ids array<long>, seen_counts array<long>"""


@dataclass(frozen=True)
class Shard:
    """Consecutive documents and the frequency ranks of their tokens."""

    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        sections = [
            np.array([self.start, len(self.lengths), len(self.ranks)], "<i8"),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.lengths.astype("<u4"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            *stream_vbyte.encode(self.ranks),
        ]
        return b"".join([MAGIC, *(section.tobytes() for section in sections)])

    @classmethod
    def from_bytes(cls, content: bytes | pa.Buffer) -> Shard:
        reader = pa.BufferReader(content)
        if reader.read(len(MAGIC)) != MAGIC:
            raise ValueError("This is not a shard of tokens.")

        def read_section(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
            )

        start, n_documents, n_tokens = read_section("<i8", 3).tolist()
        doc_ids, lengths, is_null = (
            read_section(dtype, n_documents) for dtype in ("<i8", "<u4", "?")
        )
        control = read_section("u1", -(-n_tokens // 4))
        ranks = stream_vbyte.decode(
            control, np.frombuffer(reader.read_buffer(), "u1"), n_tokens
        )
        return cls(
            start, pa.array(doc_ids, mask=is_null), lengths.astype(np.int64), ranks
        )


def default_tokenizer_path() -> str:
    """Return the path to the 50k byte-level BPE vocabulary under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    order_by: Sequence[Column] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode each text, append `eos_id`, and write the ids to `output_dir`, which must be empty.

    Documents are sorted by `order_by` and then `doc_id`, nulls first. Rows with duplicate ids
    are all written, ordered by text hash. A null or empty text encodes to just `eos_id`.
    Each shard holds up to `shard_bytes` of text, or a single larger document. Frequency ties are
    broken by token id. The directory must be accessible to both Spark and pyarrow.
    Returns one row per shard: `file`, `start`, `n_documents`, `n_tokens` and `n_bytes`.
    Other columns are ignored, and empty input produces a complete output with no shards.
    """
    spark = documents.sparkSession
    if list_folder(spark, output_dir):
        raise ValueError(f"{output_dir} is not empty.")
    staged_shards = _tokenize_to_shards(
        documents, tokenizer_path, eos_id, order_by, shard_bytes
    )
    staged_shards = settle(staged_shards, "token-drafts")
    rank_to_id = _ids_by_frequency(staged_shards)

    file_system, output_path = resolve_hadoop_path(spark, output_dir)
    file_system.mkdirs(output_path)
    output_uri = file_system.resolvePath(output_path).toUri().toASCIIString()
    shards = settle(
        _write_shards(_with_start_offsets(staged_shards), rank_to_id, output_uri),
        "token-shards",
    )
    _publish(output_uri, RANKS_FILE, rank_to_id.tobytes())
    return shards


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""
    file_system, marker_path = resolve_hadoop_path(
        spark, join_path(input_dir, RANKS_FILE)
    )
    if not file_system.exists(marker_path):
        raise ValueError(f"{input_dir} holds no finished token files.")
    reader = spark.read.format("binaryFile")
    rank_to_id = np.frombuffer(
        reader.load(join_path(input_dir, RANKS_FILE)).first().content, "<u4"
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            shard = Shard.from_bytes(content.as_buffer())
            offsets = lengths_to_offsets(shard.lengths)
            for row_slice in slice_by_size(shard.lengths, TOKENS_PER_BATCH):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[row_slice],
                        "start": shard.start + bounds[:-1],
                        "n_tokens": shard.lengths[row_slice],
                        "ids": binary_array(
                            rank_to_id.take(shard.ranks[bounds[0] : bounds[-1]]),
                            bounds - bounds[0],
                        ),
                    }
                )

    shards = (
        reader.option("pathGlobFilter", "tokens-*.svb")
        .load(input_dir)
        .select("content")
    )
    return shards.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_to_shards(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    order_by: Sequence[Column],
    shard_bytes: int,
) -> DataFrame:
    """Return one `STAGED_SHARD_SCHEMA` row per shard. Ids stay compressed until ranks are known."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    sort_keys = {f"key_{index}": key for index, key in enumerate(order_by)}
    texts = select_id_and_text(
        documents, text_hash(), *(key.alias(name) for name, key in sort_keys.items())
    )
    sort_cols = [*sort_keys, "doc_id", "text_hash"]
    n_tasks = get_task_count(
        texts, get_partition_count(texts, count_text_bytes(texts), PART_BYTES)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, start = None, 0
        for shards in _group_batches(
            split_batches(batches, limit=shard_bytes), PART_BYTES * 5 // 4
        ):
            tokenizer = tokenizer or BulkTokenizer(tokenizer_json.value)
            encoded = tokenizer.encode([shard["text"] for shard in shards])
            for shard, (ids, offsets) in zip(shards, encoded):
                ids = np.insert(ids, offsets[1:], eos_id)
                yield _build_staged_shard(shard, start, ids, np.diff(offsets) + 1)
                start += len(ids)

    return (
        texts.repartitionByRange(n_tasks, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            F.spark_partition_id().alias("part"),
            "doc_id",
            F.make_valid_utf8("text").alias("text"),
        )
        .mapInArrow(tokenize_partition, STAGED_SHARD_SCHEMA)
    )


def _group_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= target_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _build_staged_shard(
    shard: pa.RecordBatch, start: int, ids: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    def wrap_in_list(values: np.ndarray | pa.Array) -> pa.ListArray:
        return list_array(values, np.array([0, len(values)]))

    counts = np.bincount(ids)
    seen_ids = np.flatnonzero(counts)
    # Byte planes compress faster and smaller than whole integers: the upper two are mostly zero.
    planes = ids.astype("<u4").view("<u2").reshape(-1, 2).T
    return pa.record_batch(
        {
            "part": shard["part"][:1],
            "start_in_part": [start],
            "n_tokens": [len(ids)],
            "doc_ids": wrap_in_list(shard["doc_id"]),
            "lengths": wrap_in_list(lengths),
            "ids": [zstandard.compress(planes.tobytes(), 1)],
            "seen_ids": wrap_in_list(seen_ids),
            "seen_counts": wrap_in_list(counts[seen_ids]),
        }
    )


def _decompress_ids(compressed: pa.Buffer) -> np.ndarray:
    low, high = np.frombuffer(zstandard.decompress(compressed), "<u2").reshape(2, -1)
    return low | high.astype(np.uint32) << 16


def _ids_by_frequency(staged_shards: DataFrame) -> np.ndarray:
    """Return all token ids up to the highest one in use, most frequent first.

    The data collected to the driver is bounded by the vocabulary size.
    """
    token_counts = (
        staged_shards.select(F.inline(F.arrays_zip("seen_ids", "seen_counts")))
        .groupBy("seen_ids")
        .agg(F.sum("seen_counts").alias("count"))
        .toArrow()
    )
    ids = token_counts["seen_ids"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = token_counts["count"].to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _with_start_offsets(staged_shards: DataFrame) -> DataFrame:
    partitions = staged_shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    # Safe to broadcast: one narrow row per tokenisation task, which Spark already tracks anyway.
    partitions = F.broadcast(
        partitions.select("part", partition_offset.alias("before"))
    )
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return staged_shards.join(partitions, "part").select(
        start, "doc_ids", "lengths", "ids"
    )


def _write_shards(
    staged_shards: DataFrame, rank_to_id: np.ndarray, output_uri: str
) -> DataFrame:
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for start, doc_ids, lengths, ids in rows:
            ranks = id_to_rank.take(_decompress_ids(ids.as_buffer()))
            shard = Shard(
                start.as_py(), doc_ids.values, lengths.values.to_numpy(), ranks
            )
            file_name = f"tokens-{shard.start:016d}.svb"
            content = shard.to_bytes()
            _publish(output_uri, file_name, content)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "start": [shard.start],
                    "n_documents": [len(shard.lengths)],
                    "n_tokens": [len(ranks)],
                    "n_bytes": [len(content)],
                }
            )

    return staged_shards.mapInArrow(
        write_partition,
        "file string, start long, n_documents long, n_tokens long, n_bytes long",
    )


def _publish(output_uri: str, file_name: str, content: bytes) -> None:
    """Write via a temp file so readers never see partial data. Task retries are idempotent."""
    file_system, path = FileSystem.from_uri(output_uri)
    temp_path = f"{path}/_{file_name}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{path}/{file_name}")
