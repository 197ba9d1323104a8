"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. The document's score is
the sum of those conditional log-probabilities. The network is trained on the whole corpus using
local updates with model averaging: each task trains a replica on its own partition, and the
replicas are averaged before the next shard of the corpus is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm.arrays import (
    binary_array,
    binary_parts,
    segment_sums,
    enable_memory_reuse,
)
from levyline.llm.corpus import (
    select_id_and_text,
    map_texts,
    ensure_min_parallelism,
    split_batches,
    settle,
)
from levyline.llm.learning import Adam
from levyline.llm.lexicon import Lexicon, build_lexicon
from levyline.llm.window_network import NetworkShape, WindowNetwork
from levyline.operators.relational import broadcast_if_small

BATCH_TOKENS = 4096

# Tokens are shuffled within a text buffer of this size, so each minibatch spans many documents.
SHUFFLE_BYTES = 2 << 20

# Network replicas are averaged in slices of this many weights, one task per slice.
SLICE_WEIGHTS = 4096


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model.

    `unlisted_counts` is a scratch table, so the model is only valid within its `scratch_scope`.
    """

    lexicon: Lexicon
    network: WindowNetwork
    unlisted_counts: DataFrame


def train_masked_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    listed_words: int = 200_000,
    epochs: int = 1,
    averagings: int = 4,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> MaskedModel:
    """Train on the full corpus for `epochs` epochs, with `averagings` averaging rounds per epoch.

    Words are split on ASCII whitespace. Null and empty texts contribute nothing, and duplicate
    rows count each time. An empty corpus still produces a model that can score any text.
    Word counts are exact: the top `listed_words` are broadcast, and the rest stay in a table.
    """
    df = ensure_min_parallelism(select_id_and_text(documents))
    lexicon, unlisted_counts = build_lexicon(df, shape.n_tokens, listed_words)
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(vars(lexicon))
    network = WindowNetwork.initial(shape, lexicon.token_counts, seed)
    for step in range(epochs * averagings):
        epoch, shard_id = divmod(step, averagings)
        shard_df = df.where(
            F.pmod(F.xxhash64(F.lit(seed + epoch), "doc_id"), F.lit(averagings))
            == shard_id
        )
        decayed_rate = learning_rate * (1 - step / (epochs * averagings))
        network = _train_and_average(
            shard_df, network, lexicon_bc, decayed_rate, seed + step
        )
    return MaskedModel(lexicon, network, unlisted_counts)


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` per input row.

    The log-likelihood is in nats and at most 0. Perplexity is per word, so it is comparable across
    document lengths; lower means more predictable. A null or empty text has no tokens, a
    log-likelihood of 0 and a null perplexity.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    shape = model.network.shape
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (vars(model.lexicon), model.network.weights)
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        enable_memory_reuse()
        lexicon_fields, weights = model_bc.value
        network = WindowNetwork(shape, weights)
        tokens, scores, offsets, unlisted = Lexicon(
            **lexicon_fields
        ).encode_with_unlisted(batch["text"])
        contexts = shape.contexts(tokens, offsets)
        for start in range(0, len(tokens), BATCH_TOKENS):
            minibatch = slice(start, start + BATCH_TOKENS)
            scores[minibatch] += network.log_probabilities(
                contexts[minibatch], tokens[minibatch]
            )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "partial": segment_sums(scores, offsets, np.float64),
            "unlisted": unlisted,
        }

    schema = """doc_id long, n_tokens long, partial double,
        unlisted array<struct<key: long, uses: long>>"""
    scored_df = map_texts(
        ensure_min_parallelism(select_id_and_text(documents)), score_batch, schema
    )
    # Ids may be null or duplicated, so add a surrogate key to join on.
    scored_df = settle(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )
    corrections = (
        scored_df.select("row", F.inline("unlisted"))
        .join(broadcast_if_small(model.unlisted_counts), "key")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.log("count")).alias("credit"))
    )
    log_likelihood = F.col("partial") + F.coalesce("credit", F.lit(0.0))
    return scored_df.join(
        broadcast_if_small(settle(corrections, "word-credits")), "row", "left"
    ).select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _train_and_average(
    df: DataFrame,
    network: WindowNetwork,
    lexicon_bc: Broadcast,
    learning_rate: float,
    seed: int,
) -> WindowNetwork:
    """Train a replica for one pass over each partition, then average them weighted by token count."""
    shape = network.shape
    weights_bc = df.sparkSession.sparkContext.broadcast(network.weights)
    slice_offsets = np.append(
        np.arange(0, len(network.weights), SLICE_WEIGHTS), len(network.weights)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        replica = WindowNetwork(shape, weights_bc.value.copy())
        rng = np.random.default_rng(seed)
        optimiser = Adam([replica.weights])
        token_count = 0
        for chunk in split_batches(batches, limit=SHUFFLE_BYTES):
            tokens, _, offsets = Lexicon(**lexicon_bc.value).encode(chunk["text"])
            contexts = shape.contexts(tokens, offsets)
            order = rng.permutation(len(tokens))
            for start in range(0, len(tokens), BATCH_TOKENS):
                minibatch = order[start : start + BATCH_TOKENS]
                gradient = replica.gradient(
                    contexts.take(minibatch, axis=0), tokens[minibatch]
                )
                optimiser.step(
                    [gradient * np.float32(len(minibatch) / BATCH_TOKENS)],
                    learning_rate,
                )
            token_count += len(tokens)
        if token_count:
            slice_ids = np.arange(len(slice_offsets) - 1)
            yield pa.record_batch(
                {
                    "slice": slice_ids,
                    "seen": np.full(len(slice_ids), token_count),
                    "weights": binary_array(replica.weights, slice_offsets),
                }
            )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, token_count = 0.0, 0
        for batch in batches:
            weights = binary_parts(batch["weights"], np.float32)[0].reshape(
                len(batch), -1
            )
            weighted_sum += batch["seen"].to_numpy() @ weights
            token_count += batch["seen"].to_numpy().sum()
        mean = (weighted_sum / token_count).astype(np.float32)
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "weights": [mean.tobytes()]}
        )

    slice_means = (
        df.select("text")
        .mapInArrow(train_partition, "slice long, seen long, weights binary")
        .groupBy("slice")
        .applyInArrow(average_weights, "slice long, weights binary")
        .toArrow()
        .sort_by("slice")
    )
    return (
        WindowNetwork(shape, binary_parts(slice_means["weights"], np.float32)[0])
        if len(slice_means)
        else network
    )
