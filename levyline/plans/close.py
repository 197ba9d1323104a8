"""Period close: apply all pending changes and write the result to a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.operators import (
    amended_returns,
    billing_feed,
    certificate_changes,
    rate_notices,
)
from levyline.operators.admission import validate_staged_rows
from levyline.operators.exposure import state_scorecard
from levyline.operators.ledger import Ledger
from levyline.operators.merging import get_quarantined_changes, usable
from levyline.operators.relational import union_all
from levyline.operators.staging import extract_table_rows
from levyline.schema import STORED_TABLES, TAX_RETURNS
from levyline.sizing import sized_job
from levyline.sources.scratch import scratch_scope
from levyline.sources.tables import (
    resolve_output_folder,
    replacing,
    save_table,
    save_tables,
)


@sized_job
def period_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all inbound tables into a new store and return opening and closing state scorecards.

    Staged inserts are loaded first so billing events, rate notices, certificate changes and staged
    returns can reference them. Rejected rows go to five `quarantined_` tables with a reason.
    Every run starts from `data_dir`, so the job is idempotent. The store cannot be opened until
    `scorecards` has also been saved.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "period-close")
    opening_ledger = Ledger.open(spark, data_dir)
    with replacing(spark, folder), scratch_scope():
        saved_tables = save_tables(spark, build_closing_tables(opening_ledger), folder)
        closing_ledger = opening_ledger.replace(
            **{name: saved_tables[name] for name in STORED_TABLES}
        )
        scorecards = union_all(
            state_scorecard(ledger).select(F.lit(snapshot).alias("snapshot"), "*")
            for snapshot, ledger in (
                ("OPENING", opening_ledger),
                ("CLOSING", closing_ledger),
            )
        )
        return save_table(scorecards, folder, "scorecards")


def build_closing_tables(opening_ledger: Ledger) -> dict[str, DataFrame]:
    """Return the eight stored tables with pending changes applied, plus the quarantine tables."""
    inserts = opening_ledger.staged_rows.where(
        ~F.col("target_table").eqNullSafe(TAX_RETURNS.name)
    )
    returns = amended_returns.staged_returns(opening_ledger)
    change_feeds = [
        opening_ledger.billing_feed,
        opening_ledger.rate_notices,
        opening_ledger.certificate_changes,
    ]
    validation = validate_staged_rows(
        opening_ledger.replace(staged_rows=inserts),
        [*change_feeds, extract_table_rows(returns, TAX_RETURNS)],
    )
    # No merge reads a table that another modifies, so all four can use the post-insert ledger.
    loaded_ledger = opening_ledger.replace(**validation.appended_to(opening_ledger))
    submissions = amended_returns.validate_submissions(
        returns, loaded_ledger.jurisdictions
    )
    closing_ledger = loaded_ledger.replace(
        invoices=billing_feed.merged_invoices(loaded_ledger),
        invoice_lines=billing_feed.merged_lines(loaded_ledger),
        tax_rates=rate_notices.build_merged_rates(loaded_ledger),
        exemption_certificates=certificate_changes.apply_certificate_changes(
            loaded_ledger
        ),
        tax_returns=amended_returns.upsert_returns(
            loaded_ledger.tax_returns, usable(submissions)
        ),
    )
    changes = certificate_changes.validate_changes(loaded_ledger.certificate_changes)
    return {
        name: closing_ledger[name].select(*table.columns)
        for name, table in STORED_TABLES.items()
    } | {
        "quarantined_records": validation.rejected,
        "quarantined_events": get_quarantined_changes(
            billing_feed.validate_events(loaded_ledger.billing_feed)
        ),
        "quarantined_notices": get_quarantined_changes(
            rate_notices.validate_notices(loaded_ledger)
        ),
        "quarantined_changes": get_quarantined_changes(changes),
        "quarantined_returns": get_quarantined_changes(submissions),
    }
