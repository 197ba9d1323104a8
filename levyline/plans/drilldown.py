"""Sales ledger store optimized for point lookups by invoice, customer, product or jurisdiction.

The store is plain Parquet: one copy of the ledger per lookup key, hash-partitioned on that key and
sorted by key and date. A lookup lists a single partition and skips non-matching row groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levyline.operators.relational import union_all
from levyline.schema import INVOICE_LINES, INVOICES
from levyline.session import map_concurrently
from levyline.sizing import sized_job
from levyline.sources.blocks import BLOCK_COLUMN, collect_block_ids, read_blocks
from levyline.sources.files import join_path, read_text, write_text
from levyline.sources.scratch import COMPACT_PARQUET_OPTIONS
from levyline.sources.tables import (
    TaxTables,
    create_empty_table,
    resolve_output_folder,
    replacing,
    require_complete,
    get_table_path,
)

LOOKUP_KEYS = {
    "INVOICE": "transaction_id",
    "CUSTOMER": "customer_id",
    "PRODUCT": "product_id",
    "JURISDICTION": "jurisdiction_id",
}
LEDGER_ROW_SCHEMA = StructType(
    [
        *INVOICES.struct,
        *(field for field in INVOICE_LINES.struct if field not in INVOICES.struct),
    ]
)

BUCKET_COUNT_FILE = "_BLOCKS"
ROW_GROUP_BYTES = 8 << 20

# These copies need no shuffle: the join has already co-located each invoice's rows, and
# jurisdictions have low cardinality, so they form long runs in every file. Small row groups let
# lookups skip the rest of a file, and dictionaries or Bloom filters prune files without the value.
SORTED_PER_FILE = ("transaction_id", "jurisdiction_id")
SHORT_ROW_GROUP_BYTES = 512 << 10
KEYS_PER_SHORT_ROW_GROUP = 25_000


@sized_job
def ledger_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_block: int = 50_000_000,
) -> DataFrame:
    """Build the lookup store and drill down from the largest sale.

    Returns the rows for that sale's invoice, customer and product, and for its jurisdiction in
    the same month, each labeled in the `lookup` column. Ties are broken by the lowest `line_id`.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "drilldown")
    with replacing(spark, folder):
        tables = TaxTables.open(spark, data_dir)
        num_buckets = (
            max(tables.invoice_lines.count(), tables.invoices.count()) // rows_per_block
            + 1
        )
        first_key, *other_keys = LOOKUP_KEYS.values()
        # The first copy retains rows with a null key because the other copies are derived from it.
        _save_bucketed_copy(build_ledger_rows(tables), folder, first_key, num_buckets)
        df = (
            spark.read.schema(LEDGER_ROW_SCHEMA)
            .parquet(_get_copy_path(folder, first_key))
            .drop(BLOCK_COLUMN)
        )
        map_concurrently(
            spark,
            lambda key: _save_bucketed_copy(
                df.dropna(subset=key), folder, key, num_buckets
            ),
            other_keys,
        )
        write_text(spark, join_path(folder, BUCKET_COUNT_FILE), str(num_buckets))
        largest_sale = (
            df.dropna(subset=["line_id", "invoice_no"])
            .orderBy((F.col("quantity") * F.col("unit_price")).desc(), "line_id")
            .withColumn(
                "month", F.struct(F.trunc("txn_date", "month"), F.last_day("txn_date"))
            )
            .first()
        )
    if largest_sale is None:
        return create_empty_table(spark, LEDGER_ROW_SCHEMA).select(
            F.lit("").alias("lookup"), "*"
        )
    return union_all(
        look_up_ledger(
            spark,
            folder,
            key,
            largest_sale[key],
            *(largest_sale.month if lookup == "JURISDICTION" else ()),
        ).select(F.lit(lookup).alias("lookup"), "*")
        for lookup, key in LOOKUP_KEYS.items()
    )


def look_up_ledger(
    spark: SparkSession,
    data_dir: str,
    key: str,
    value: int,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return rows where `key` equals `value` from a store written by `ledger_drilldown`.

    `key` must be transaction_id, customer_id, product_id or jurisdiction_id. `first_day` and
    `last_day` are optional, inclusive date bounds.
    """
    if key not in LOOKUP_KEYS.values():
        raise ValueError(
            f"Unknown key {key!r}; choose from {', '.join(LOOKUP_KEYS.values())}."
        )
    require_complete(spark, data_dir)
    num_buckets = read_text(spark, join_path(data_dir, BUCKET_COUNT_FILE))
    if num_buckets is None:
        raise ValueError(f"{data_dir} holds no ledger that was saved for lookups.")
    bucket_ids = collect_block_ids(
        spark.range(1), _compute_bucket_id(F.lit(value), int(num_buckets))
    )
    df = read_blocks(
        spark, _get_copy_path(data_dir, key), LEDGER_ROW_SCHEMA, bucket_ids
    )
    df = df.where(F.col(key) == value)
    if first_day is not None:
        df = df.where(F.col("txn_date") >= first_day)
    if last_day is not None:
        df = df.where(F.col("txn_date") <= last_day)
    return df


def build_ledger_rows(tables: TaxTables) -> DataFrame:
    """Join lines to their invoices, keeping unmatched rows from both sides.

    The full outer join is written as a left join plus an anti join, because Spark can split
    skewed partitions for those join types but not for a full outer join.
    """
    lines = tables.invoice_lines
    invoices = tables.invoices
    unmatched_invoices = invoices.join(
        lines.select("transaction_id").distinct(), "transaction_id", "left_anti"
    )
    joined = lines.join(invoices, "transaction_id", "left")
    return joined.unionByName(unmatched_invoices, allowMissingColumns=True).select(
        *LEDGER_ROW_SCHEMA.names
    )


def _save_bucketed_copy(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    df = df.withColumn(BLOCK_COLUMN, _compute_bucket_id(F.col(key), num_buckets))
    sort_cols = [BLOCK_COLUMN, key, "txn_date", "transaction_id", "line_id"]
    if key in SORTED_PER_FILE:
        sorted_df = df.sortWithinPartitions(*sort_cols)
        parquet_options = {
            "parquet.block.size": SHORT_ROW_GROUP_BYTES,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": KEYS_PER_SHORT_ROW_GROUP,
        }
    else:
        sorted_df = df.orderBy(*sort_cols)
        parquet_options = {"parquet.block.size": ROW_GROUP_BYTES}
    writer = sorted_df.write.partitionBy(BLOCK_COLUMN).options(
        **COMPACT_PARQUET_OPTIONS, **parquet_options
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        _get_copy_path(folder, key), "overwrite"
    )


def _compute_bucket_id(value: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(value.cast("bigint")), F.lit(num_buckets))


def _get_copy_path(folder: str, key: str) -> str:
    return get_table_path(folder, f"by_{key}")
