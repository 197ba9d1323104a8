"""Interleave sources so that every contiguous range of the output matches their target weights.

Uses proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996). Each source is
shuffled and split into blocks. Block j (zero-based) of a source with weight w is released at
slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned to the released
block with the earliest deadline. After any t slots, a source's slot count differs from t * w by
less than one.

Scheduling windows are derived from the weights with integer arithmetic, regardless of the number
and size of the sources, and `scheduling` assigns slots in parallel. Everything here is Spark SQL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.llm.corpus import get_partition_count
from levyline.llm.scheduling import earliest_deadline_first
from levyline.operators.relational import broadcast_if_small
from levyline.sources.scratch import stash

# Number rows in slices of about this many documents, so no task sorts an entire large source.
SLICE_DOCUMENTS = 100_000
MIN_SLICE_BITS = 8

# Weights are scaled to integer shares whose total has this many digits. That leaves 14 of a
# decimal's 38 digits for the block numbers they are multiplied by.
SHARE_DIGITS = 24

SCHEDULE_COLUMNS = [
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
]


def capped_weights(documents: DataFrame, max_share: float = 0.1) -> DataFrame:
    """Return target weights (`source`, `weight`) with dominant sources capped.

    A source's weight is its document count, capped at `max_share` of the corpus or the mean
    source size, whichever is larger.
    """
    source_sizes = stash(documents.groupBy("source").count(), "source-sizes")
    cap = source_sizes.agg(
        F.ceil(F.greatest(F.sum("count") * max_share, F.avg("count")))
    ).scalar()
    return source_sizes.select("source", F.least("count", cap).alias("weight"))


def schedule_mix(
    documents: DataFrame,
    weights: DataFrame,
    block_size: int = 1,
    period: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return the `doc_id`, `source` and schedule columns for each row of `documents`.

    `weights` has a `source` and a positive `weight` on any scale; duplicate sources are summed.
    Weights are cast to doubles and kept to 24 digits of their total. `period` is the number of
    slots scheduled per chunk and does not affect the result.

    - `weight`: the source's share of all slots.
    - `block`: the index of the document's block of `block_size` documents within its source.
    - `release`, `deadline`, `slot`: the block's scheduling window and its assigned slot in it.
    - `position`: the document's sort position in the mix.
    - `selected`: whether it is within its source's quota or its slot is before the end of the
      mix. The mix ends when the target weights would exhaust a source, and a quota is a source's
      share of that length. The remaining documents are surplus; none is oversampled.

    Null is treated as a regular source. A source without a positive weight is not selected, and
    its other columns are null. Duplicate rows and null ids each get a distinct position. The
    order depends on ids and `seed`, never on text or input partitioning. Deadline ties are broken
    by source name. Other columns are ignored, and empty input returns no rows.
    Raises ValueError if a weight is so small that its positions would overflow 64 bits.
    """
    df = documents.select("doc_id", "source")
    return _build_schedule(df, weights, block_size, period, seed).select(
        "row.*", *SCHEDULE_COLUMNS
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_size: int = 1,
    period: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `schedule_mix`, with all input columns, in schedule order."""
    schedule = _build_schedule(documents, weights, block_size, period, seed)
    return schedule.where("selected").orderBy("position").select("row.*")


def _build_schedule(
    documents: DataFrame, weights: DataFrame, block_size: int, period: int, seed: int
) -> DataFrame:
    if block_size < 1 or period < 1:
        raise ValueError("block_size and period must be positive.")
    n_documents = documents.count()
    slice_bits = max((n_documents // SLICE_DOCUMENTS).bit_length(), MIN_SLICE_BITS)
    keyed_df = documents.select(
        F.struct("*").alias("row"),
        _null_safe_source_key(),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ).withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    slices = stash(keyed_df.groupBy("origin", "slice").count(), "mix-slices")
    quotas = stash(_compute_quotas(slices, weights, block_size), "mix-quotas")

    preceding_window = (
        Window.partitionBy("origin")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = slices.withColumn(
        "before", F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
    )
    slices = stash(slices.join(broadcast_if_small(quotas), "origin"), "mix")

    repartitioned = slices.repartition(
        get_partition_count(slices, n_documents, SLICE_DOCUMENTS), "origin", "slice"
    )
    block_jobs = stash(_build_block_jobs(repartitioned, block_size), "mix-blocks")
    slots = earliest_deadline_first(block_jobs, period, quotas.count())

    slice_window = Window.partitionBy("origin", "slice").orderBy("draw", "row.doc_id")
    is_selected = (F.col("number") < F.col("quota")) | (
        F.col("slot") < F.col("horizon")
    )
    return (
        keyed_df.withColumn("number", F.row_number().over(slice_window) - 1)
        .join(broadcast_if_small(slices), ["origin", "slice"], "left")
        .withColumn("number", F.col("before") + F.col("number"))
        .withColumn("block", _floor_div(F.col("number"), F.lit(block_size)))
        # Rows without a weight have no block. Salt them with negative join keys to avoid skew.
        .withColumn("turn", F.coalesce("block", F.col("draw").bitwiseOR(-(2**63))))
        .join(
            broadcast_if_small(slots).select("job.*", "slot"),
            ["origin", "turn"],
            "left",
        )
        .withColumns(
            {
                "position": F.col("slot") * block_size + F.col("number") % block_size,
                "selected": F.coalesce(is_selected, F.lit(False)),
            }
        )
    )


def _compute_quotas(
    slices: DataFrame, weights: DataFrame, block_size: int
) -> DataFrame:
    """Compute each weighted source's integer `share` of `total`, normalised `weight` and `quota`.

    `horizon` is the number of full slots before the first source is exhausted.
    """
    weight = F.col("weight").cast("double")
    target_weights = (
        weights.where((weight > 0) & (weight < float("inf")))
        .groupBy(_null_safe_source_key())
        .agg(F.sum(weight).alias("weight"))
    )
    sources = (
        slices.groupBy("origin")
        .agg(F.sum("count").alias("size"))
        .join(target_weights, "origin")
    )
    sources = stash(sources, "mix-sources")
    size_ratio = F.col("size") / weight
    weight_sum, max_ratio = sources.agg(
        F.sum(weight), F.max(size_ratio + block_size / weight)
    ).first()
    if weight_sum and weight_sum * max_ratio >= 2**62:
        raise ValueError("A weight is too small for its positions to fit 64 bits.")

    power = SHARE_DIGITS - 1 - Decimal(weight_sum or 1).adjusted()
    sources = sources.withColumn("share", _scale_by_power_of_ten(weight, power))
    summary = sources.agg(
        F.sum("share").alias("total"),
        F.min_by(F.struct("size", "share"), size_ratio).alias("scarce"),
    )
    return sources.crossJoin(F.broadcast(summary)).select(
        "origin",
        "share",
        "total",
        (weight / (weight_sum or 1.0)).alias("weight"),
        F.expr("scarce.size * share div scarce.share").alias("quota"),
        F.expr(f"scarce.size * total div scarce.share div {block_size}").alias(
            "horizon"
        ),
    )


def _build_block_jobs(slices: DataFrame, block_size: int) -> DataFrame:
    """Build a `job` for each block that starts in one of the `slices`. `turn` is the block index."""
    row_numbers = F.sequence("before", F.col("before") + F.col("count") - 1)
    release = F.expr("turn * total div share").alias("release")
    deadline = F.expr("((turn + 1) * total + share - 1) div share").alias("deadline")
    return (
        slices.withColumn("number", F.explode(row_numbers))
        .where(F.col("number") % block_size == 0)
        .withColumn("turn", _floor_div(F.col("number"), F.lit(block_size)))
        .select(F.struct(deadline, "origin", "turn", release).alias("job"))
    )


def _scale_by_power_of_ten(value: Column, power: int) -> Column:
    """Multiply a double by 10 ** `power` and return it as a decimal(38, 0).

    Rewriting the exponent in the string representation avoids floating-point error.
    """
    parts = F.split(value.cast("string"), "E")
    exponent = F.coalesce(F.get(parts, 1).cast("int"), F.lit(0)) + power
    return F.concat(parts[0], F.lit("E"), exponent.cast("string")).cast(
        "decimal(38, 0)"
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a join key on which null sources match."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
