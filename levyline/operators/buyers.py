"""Entity resolution of customer accounts into buyer groups, and exemption exposure per group."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.money import sum_and_round
from levyline.operators.components import connected_components
from levyline.operators.coverage import cover_spans, mark_covered
from levyline.operators.ledger import Ledger
from levyline.operators.relational import join_summary
from levyline.sources.scratch import checkpoint, stash

# Characters stripped when normalizing customer names and certificate numbers.
IGNORED_CHARACTERS = " -.,"


def buyer_groups(ledger: Ledger) -> DataFrame:
    """Return each account with its buyer's `group_id` (the lowest account id) and `group_size`.

    Accounts are linked if they share a name within a state or share a certificate number.
    Links are transitive, so each group is a connected component.
    """
    return _with_group(
        ledger.customers.select("customer_id"), _find_linked_accounts(ledger)
    )


def buyer_group_exposure(ledger: Ledger) -> DataFrame:
    """Sum tax on uncovered exempt sales per buyer, and the part that linked accounts could cover."""
    linked_accounts = stash(_find_linked_accounts(ledger), "linked-accounts")
    holder_key = ["group_id", "jurisdiction_id"]
    # An account's own certificates cover none of these sales, so any match is a linked account's.
    group_spans = cover_spans(
        ledger.exemption_certificates.join(linked_accounts, "customer_id"), holder_key
    )
    invoices = _with_group(ledger.uncovered_invoices, linked_accounts)
    return (
        ledger.detail_of(mark_covered(invoices, group_spans, "curable", holder_key))
        .where(tax.is_taxable())
        .groupBy("group_id", "group_size")
        .agg(
            F.count_distinct("customer_id").alias("exposed_accounts"),
            sum_and_round(tax.statutory_tax()).alias("exposure"),
            sum_and_round(tax.statutory_tax(), where=F.col("curable")).alias(
                "curable_exposure"
            ),
        )
    )


def _find_linked_accounts(ledger: Ledger) -> DataFrame:
    """Return `group_id` and `group_size` for accounts linked to at least one other account."""
    names = ledger.customers.select(
        "customer_id", "state_code", _normalize_text("customer_name")
    )
    cert_numbers = ledger.exemption_certificates.join(
        ledger.customers, "customer_id", "left_semi"
    ).select("customer_id", _normalize_text("certificate_no"))
    members = checkpoint(
        connected_components(
            _build_star_edges(names).unionByName(_build_star_edges(cert_numbers))
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(members, groups, ["component"]).select(
        F.col("node").alias("customer_id"), "group_id", "group_size"
    )


def _build_star_edges(match_keys: DataFrame) -> DataFrame:
    """Link the lowest account id per match key to the other accounts, avoiding all-pairs edges."""
    match_keys = match_keys.where(F.col("normal_form") != "")
    key_columns = [name for name in match_keys.columns if name != "customer_id"]
    shared_keys = (
        match_keys.groupBy(*key_columns)
        .agg(
            F.min("customer_id").alias("source"), F.max("customer_id").alias("highest")
        )
        .where(F.col("source") != F.col("highest"))
    )
    return (
        join_summary(match_keys, shared_keys, key_columns)
        .select("source", F.col("customer_id").alias("target"))
        .where(F.col("source") != F.col("target"))
    )


def _normalize_text(column: str) -> Column:
    """Lowercase ASCII letters and strip `IGNORED_CHARACTERS`, leaving other characters as is."""
    return F.translate(
        column, ascii_uppercase + IGNORED_CHARACTERS, ascii_lowercase
    ).alias("normal_form")


def _with_group(df: DataFrame, linked_accounts: DataFrame) -> DataFrame:
    return df.join(linked_accounts, "customer_id", "left").withColumns(
        {
            "group_id": F.coalesce("group_id", "customer_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )
