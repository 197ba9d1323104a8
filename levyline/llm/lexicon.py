"""Map the words of a corpus to a fixed-size token vocabulary using exact corpus-wide counts.

The most frequent words get dedicated tokens. Rarer words share a token with other words in the
same suffix bucket, and each gets a share of that token's probability proportional to its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm.arrays import (
    lookup_sorted,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
)
from levyline.llm.corpus import split_batches, settle
from levyline.llm.texts import Texts, split_words


@dataclass(frozen=True)
class Lexicon:
    """Word-to-token lookup. `tokens` and `log_shares` are aligned with the sorted word `keys`.

    Unlisted words map to their suffix bucket, and `unlisted_log_shares` holds the log share of one
    occurrence per bucket. Adding the log of an unlisted word's count gives its log P(word | token).
    """

    keys: np.ndarray
    tokens: np.ndarray
    log_shares: np.ndarray
    unlisted_log_shares: np.ndarray
    token_counts: np.ndarray

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's token and log share, and each text's offset into those arrays."""
        keys, offsets = word_keys(texts, len(self.unlisted_log_shares))
        return *self._encode_keys(keys)[:2], offsets

    def encode_with_unlisted(
        self, texts: Texts
    ) -> tuple[np.ndarray | pa.ListArray, ...]:
        """Like `encode`, but also return each text's distinct unlisted words (`key`, `uses`)."""
        keys, offsets = word_keys(texts, len(self.unlisted_log_shares))
        tokens, log_shares, is_unlisted = self._encode_keys(keys)
        keys = keys[is_unlisted]
        text_ids = offsets_to_segment_ids(offsets)[is_unlisted]
        keys = keys[np.lexsort((keys, text_ids))]
        runs = run_offsets(text_ids, keys)
        word_counts = pa.StructArray.from_arrays(
            [keys[runs[:-1]], np.diff(runs)], ["key", "uses"]
        )
        list_offsets = np.searchsorted(
            text_ids[runs[:-1]], np.arange(len(offsets))
        ).astype(np.int32)
        return (
            tokens,
            log_shares,
            offsets,
            pa.ListArray.from_arrays(list_offsets, word_counts),
        )

    def _encode_keys(
        self, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_buckets = len(self.unlisted_log_shares)
        encoded = pc.dictionary_encode(pa.array(keys))
        unique_keys = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        tokens = (len(self.token_counts) - n_buckets + unique_keys % n_buckets).astype(
            np.int32
        )
        log_shares = self.unlisted_log_shares[unique_keys % n_buckets]
        order = np.argsort(unique_keys)
        indices, is_listed = lookup_sorted(self.keys, unique_keys[order])
        tokens[order[is_listed]] = self.tokens[indices[is_listed]]
        log_shares[order[is_listed]] = self.log_shares[indices[is_listed]]
        is_unlisted = np.ones(len(unique_keys), bool)
        is_unlisted[order[is_listed]] = False
        return tokens[inverse], log_shares[inverse], is_unlisted[inverse]


def word_keys(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash key for each word, and the text offsets.

    `key % n_buckets` is the word's suffix bucket, which depends only on its last two bytes.
    """
    words = split_words(texts)
    last_byte, prev_byte = (
        words.data[np.maximum(words.ends - i, words.starts)] for i in (1, 2)
    )
    suffix_buckets = (mix64(np.arange(1 << 16)) % np.uint64(n_buckets)).astype(np.int64)
    hashes = (words.hashes() >> np.uint64(n_buckets.bit_length() + 1)).view(np.int64)
    return (
        hashes * n_buckets + suffix_buckets[prev_byte.astype(np.intp) << 8 | last_byte],
        words.offsets,
    )


def build_lexicon(
    df: DataFrame, n_tokens: int, max_words: int
) -> tuple[Lexicon, DataFrame]:
    """Build a lexicon from the `text` column, using a quarter of `n_tokens` as suffix buckets.

    Returns a lexicon listing the `max_words` most frequent words, and a DataFrame with the `key`
    and `count` of every other repeated word. A word in neither is treated as occurring once.
    """
    n_buckets = n_tokens // 4

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                word_keys(chunk["text"], n_buckets)[0]
                for chunk in split_batches([batch])
            ]
            yield pa.record_batch(
                list(np.unique(np.concatenate(keys), return_counts=True)),
                ["key", "count"],
            )

    word_counts = settle(
        df.select("text")
        .mapInArrow(count_words, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count")),
        "word-counts",
    )
    top_words = word_counts.orderBy(F.desc("count"), "key").limit(max_words).toArrow()
    bucket_totals = (
        word_counts.groupBy((F.col("key") % n_buckets).alias("ending"))
        .agg(F.sum("count").alias("uses"))
        .toArrow()
    )

    keys = top_words["key"].to_numpy()
    counts = top_words["count"].to_numpy()
    rank = np.arange(len(keys))
    tokens = np.where(
        rank < n_tokens - n_buckets, rank, n_tokens - n_buckets + keys % n_buckets
    )
    # Add a pseudocount of one per suffix bucket to reserve probability for unseen words.
    bucket_ids = bucket_totals["ending"].to_numpy()
    unlisted_totals = (
        1
        + np.bincount(bucket_ids, bucket_totals["uses"].to_numpy(), n_buckets)
        - np.bincount(keys % n_buckets, counts, n_buckets)
    )
    token_counts = np.bincount(tokens, counts, n_tokens) + np.pad(
        unlisted_totals, (n_tokens - n_buckets, 0)
    )
    order = np.argsort(keys)
    lexicon = Lexicon(
        keys[order],
        tokens[order].astype(np.int32),
        np.log(counts / token_counts[tokens])[order],
        -np.log(token_counts[n_tokens - n_buckets :]),
        token_counts,
    )
    unlisted_counts = word_counts.where(F.col("count") > 1)
    if len(keys):
        tied_past_cutoff = (F.col("count") == int(counts[-1])) & (
            F.col("key") > int(keys[-1])
        )
        unlisted_counts = unlisted_counts.where(
            (F.col("count") < int(counts[-1])) | tied_past_cutoff
        )
    return lexicon, settle(unlisted_counts, "unlisted-counts")
