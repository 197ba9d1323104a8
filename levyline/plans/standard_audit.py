"""Run the twenty standard audit reports from a single load and save each as a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions.dates import DEFAULT_AS_OF
from levyline.operators.certificates import (
    expired_certificate_usage,
    expiring_certificates,
)
from levyline.operators.determination import (
    collection_findings,
    effective_rate_by_state,
    line_tax_determination,
)
from levyline.operators.exemptions import exemption_certificate_audit
from levyline.operators.exposure import (
    customer_exposure_ranking,
    exposure_summary,
    invalid_exemption_exposure,
    state_scorecard,
)
from levyline.operators.ledger import Ledger
from levyline.operators.nexus import nexus_first_crossing, nexus_running_totals
from levyline.operators.rate_errors import rate_change_impact
from levyline.operators.rate_table import missing_rate_lines, taxability_matrix
from levyline.operators.remittance import remittance_reconciliation
from levyline.operators.sales import (
    category_contribution,
    exemption_utilization,
    monthly_trend,
    sales_by_state,
)
from levyline.plans.shared_views import INVOICES, LINES, View, share_views, subtotalled
from levyline.session import map_concurrently
from levyline.sizing import sized_job
from levyline.sources.files import path_exists
from levyline.sources.scratch import scratch_scope
from levyline.sources.tables import (
    resolve_output_folder,
    replacing,
    save_table,
    get_table_path,
)

# Reports whose metrics are additive over invoice lines, so they can share a small pre-aggregate.
ADDITIVE_REPORTS = {
    effective_rate_by_state,
    category_contribution,
    exemption_utilization,
    state_scorecard,
}

UNUSED_DETAIL_COLUMNS = [
    "customer_name",
    "jurisdiction_id",
    "product_id",
    "quantity",
    "unit_price",
]


@dataclass(frozen=True)
class Report:
    """A report's operator, the shared views it reads and the arguments passed after the ledger."""

    operator: Callable[..., DataFrame]
    title: str
    reads: Sequence[View] = ()
    arguments: dict[str, object] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.operator.__name__


def build_standard_reports(as_of: date) -> dict[str, Report]:
    """Return the standard audit reports, keyed by label (Q1, Q2, ...)."""
    as_of_kwargs = {"as_of": as_of}
    reports = [
        Report(sales_by_state, "Sales and tax per state", [LINES]),
        Report(line_tax_determination, "Expected and charged tax per line", [LINES]),
        Report(collection_findings, "Lines taxed too little or too much", [LINES]),
        Report(
            exemption_certificate_audit,
            "Exempt invoices with doubtful proof",
            [INVOICES],
        ),
        Report(
            invalid_exemption_exposure,
            "Tax on unsupported exempt sales per state",
            [LINES],
        ),
        Report(
            nexus_running_totals, "Running sales against each threshold", [INVOICES]
        ),
        Report(
            nexus_first_crossing, "The day each state required registration", [INVOICES]
        ),
        Report(
            remittance_reconciliation,
            "Tax collected and remitted per month",
            [INVOICES],
        ),
        Report(
            effective_rate_by_state, "Charged and statutory rate per state", [LINES]
        ),
        Report(taxability_matrix, "What the main states tax"),
        Report(customer_exposure_ranking, "Customers ranked by tax at risk", [LINES]),
        Report(monthly_trend, "Sales, tax and growth per month", [INVOICES]),
        Report(
            expiring_certificates,
            "Certificates due for renewal",
            arguments=as_of_kwargs,
        ),
        Report(
            expired_certificate_usage,
            "Expired certificates and their use",
            arguments=as_of_kwargs,
        ),
        Report(rate_change_impact, "Shortfall against the dated rate", [LINES]),
        Report(category_contribution, "Sales and tax per category", [LINES]),
        Report(missing_rate_lines, "Sales without a rate", [LINES]),
        Report(
            exemption_utilization, "Exempt share of sales per customer type", [LINES]
        ),
        Report(state_scorecard, "State scorecard", [LINES]),
        Report(exposure_summary, "Total tax at risk", [LINES, INVOICES]),
    ]
    return {f"Q{number}": report for number, report in enumerate(reports, start=1)}


@sized_job
def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Save the standard reports (or only those in `names`), then save and return a manifest.

    The manifest must cover the whole folder, so a rerun must include every report saved there.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "reports")
    reports = build_standard_reports(as_of)
    if names is not None:
        if unknown_names := set(names) - {report.name for report in reports.values()}:
            raise ValueError(f"Unknown reports: {', '.join(sorted(unknown_names))}")
        for name in (
            report.name for report in reports.values() if report.name not in names
        ):
            if path_exists(spark, get_table_path(folder, name)):
                raise ValueError(
                    f"{folder} holds an earlier {name}, which would be left stale."
                )
        reports = {
            label: report for label, report in reports.items() if report.name in names
        }
    if not reports:
        raise ValueError("Name at least one report.")
    ledger = Ledger.open(spark, data_dir)

    def save_report(report: Report) -> int:
        source = aggregated_ledger if report.operator in ADDITIVE_REPORTS else ledger
        return save_table(
            report.operator(source, **report.arguments), folder, report.name
        ).count()

    with replacing(spark, folder), scratch_scope():
        required_views = [view for report in reports.values() for view in report.reads]
        share_views(ledger, required_views, UNUSED_DETAIL_COLUMNS)
        additive_operators = ADDITIVE_REPORTS & {
            report.operator for report in reports.values()
        }
        aggregated_ledger = (
            subtotalled(ledger) if len(additive_operators) > 1 else ledger
        )
        row_counts = map_concurrently(spark, save_report, reports.values())
        manifest_entries = [
            F.struct(
                F.lit(label).alias("report"),
                F.lit(report.name).alias("query_name"),
                F.lit(report.title).alias("title"),
                F.lit(row_count).cast("bigint").alias("row_count"),
            )
            for (label, report), row_count in zip(reports.items(), row_counts)
        ]
        manifest_df = spark.range(0, 1, numPartitions=1).select(
            F.inline(F.array(manifest_entries))
        )
        return save_table(manifest_df, folder, "manifest")
