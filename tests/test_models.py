"""Test the models for holdout accuracy, data leakage and edge-case handling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from levyline import Ledger, queries
from levyline.models.anomalies import invoice_anomaly_scores
from levyline.models.forecast import state_tax_forecast
from levyline.models.miscollection import miscollection_risk_model
from tests.support import to_multiset, run_sql_definition, values


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def with_2026_tax_zeroed(ledger: Ledger) -> Ledger:
    is_holdout = F.col("txn_date") >= "2026-01-01"
    lines = ledger.invoice_lines.join(
        ledger.invoices, "transaction_id", "left"
    ).withColumn(
        "tax_collected", F.when(is_holdout, 0).otherwise(F.col("tax_collected"))
    )
    return ledger.replace(invoice_lines=lines.select(*ledger.invoice_lines.columns))


@pytest.mark.parametrize(
    "model",
    [
        queries.product_category_classifier,
        queries.miscollection_risk_model,
        queries.state_tax_forecast,
        queries.customer_compliance_segments,
        queries.invoice_anomaly_scores,
    ],
)
def test_models_handle_edge_case_and_empty_inputs(spark, awkward_dir, empty_dir, model):
    edge_case_df = model(spark, awkward_dir)
    empty_df = model(spark, empty_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    pdf = to_pandas(edge_case_df)
    assert len(pdf) and pdf.notna().all(axis=None)
    assert np.isfinite(pdf.select_dtypes("float")).all(axis=None)


class TestCategories:
    def test_holdout_accuracy(self, spark, sample_dir):
        pdf = to_pandas(
            queries.product_category_classifier(spark, sample_dir("sf0.01"))
        )
        holdout = pdf[pdf.data_split == "TEST"]
        assert (holdout.predicted_category == holdout.tax_category).mean() >= 0.8
        assert pdf.confidence.between(0, 1).all() and pdf.product_id.is_unique

    def test_learns_from_training_names_only_and_ignores_case(self, spark, books):
        books.product("GROCERY", name="Green Tea")
        books.product("TPP", name="Steel Widget")
        books.product("grocery", name="filler " * 3000 + "TEA")
        books.product("SAAS", name="green tea")
        books.product("UNMAPPED", name="")
        result = queries.product_category_classifier(spark, books.save()).orderBy(
            "product_id"
        )
        assert values(result, "data_split", "predicted_category", "needs_review")[
            1:
        ] == [
            ("TRAIN", "GROCERY", False),
            ("TRAIN", "TPP", False),
            ("UNLABELLED", "GROCERY", True),
            ("TEST", "GROCERY", True),
            ("UNLABELLED", "TPP", True),
        ]

    def test_predicts_null_without_training_data(self, spark, books):
        books.rows["products"][0]["product_id"] = 5
        result = queries.product_category_classifier(spark, books.save())
        assert values(result) == [(5, "TPP", "TEST", None, None, True)]


class TestMiscollection:
    def test_labels_and_roc_auc(self, spark, sample_dir):
        data_dir = sample_dir("sf0.01")
        pdf = to_pandas(queries.miscollection_risk_model(spark, data_dir)).set_index(
            "transaction_id"
        )
        lines = run_sql_definition(data_dir, "assessed_lines").to_pandas(
            date_as_object=False
        )
        lines = lines[lines.txn_date >= "2026-01-01"]
        labels = (
            (lines.billing_error.astype(float).abs() > 0.01)
            .groupby(lines.transaction_id)
            .max()
        )
        assert pdf.miscollected.to_dict() == labels.to_dict()
        assert pdf.risk_score.between(0, 1).all()
        num_positives = pdf.miscollected.sum()
        mean_rank = pdf.risk_score.rank()[pdf.miscollected == 1].mean()
        assert (mean_rank - (num_positives + 1) / 2) / (len(pdf) - num_positives) >= 0.8

    def test_holdout_tax_does_not_leak_into_scores(self, spark, sample_dir):
        ledger = Ledger.open(spark, sample_dir("sf0.001"))
        baseline_scores, zeroed_tax_scores = (
            to_multiset(miscollection_risk_model(input_ledger).drop("miscollected"))
            for input_ledger in (ledger, with_2026_tax_zeroed(ledger))
        )
        assert baseline_scores == zeroed_tax_scores


class TestForecast:
    def test_outperforms_seasonal_naive_baseline(self, spark, sample_dir):
        data_dir = sample_dir("sf0.1")
        pdf = to_pandas(queries.state_tax_forecast(spark, data_dir))
        invoices = run_sql_definition(data_dir, "shipped_invoices").to_pandas(
            date_as_object=False
        )
        monthly_tax = invoices.groupby(
            ["state_code", invoices.txn_date.dt.strftime("%Y-%m")]
        ).tax.sum()

        def get_actual_tax(year: str) -> np.ndarray:
            keys = zip(pdf.state_code, pdf.period.str.replace("2026", year))
            return np.array([float(monthly_tax.get(key, 0)) for key in keys])

        assert (pdf.groupby("state_code").size() == 6).all()
        assert (pdf.actual_tax.astype(float) == get_actual_tax("2026")).all()
        total_abs_error = np.abs(pdf.forecast_tax - get_actual_tax("2026")).sum()
        assert total_abs_error <= 0.25 * get_actual_tax("2026").sum()
        assert (
            total_abs_error
            < np.abs(get_actual_tax("2025") - get_actual_tax("2026")).sum()
        )

    def test_extrapolates_trend_and_seasonality_without_leakage(self, spark, books):
        for year, level in ((2024, 100), (2025, 150), (2026, 7)):
            for month in range(1, 13):
                books.sale(f"{year}-{month:02}-10", tax=level * month)
        forecast = state_tax_forecast(books.ledger(spark)).orderBy("period")
        assert values(forecast, "forecast_tax") == [
            225 * month for month in range(1, 7)
        ]


def test_segments_explain_at_least_half_of_variance(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    pdf = to_pandas(queries.customer_compliance_segments(spark, data_dir)).set_index(
        "customer_id"
    )
    customers = pd.read_parquet(f"{data_dir}/customers.parquet").rename(
        columns={"state_code": "home"}
    )
    invoices = (
        run_sql_definition(data_dir, "shipped_invoices").to_pandas().merge(customers)
    )
    expected = (
        invoices.assign(exempt=invoices.exemption_applied == 1)
        .assign(interstate=invoices.state_code != invoices.home)
        .groupby("customer_id")
        .agg(
            num_invoices=("amount", "size"),
            sales=("amount", "sum"),
            exempt_share=("exempt", "mean"),
            interstate_share=("interstate", "mean"),
        )
    )
    pd.testing.assert_frame_equal(pdf.drop(columns="segment").sort_index(), expected)

    features = expected.astype(float)
    features["num_invoices"] = np.log(features.num_invoices)
    features["sales"] = np.log1p(features.sales)
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= (features**2).sum().sum() / 2


def test_injected_anomalies_rank_first_with_expected_reasons(spark, books):
    texas_id = books.jurisdiction("TX")
    books.rate("0.05")
    books.rate("0.05", jurisdiction_id=texas_id)
    reseller_id = books.customer(kind="RESELLER", state="TX")
    for index in range(200):
        books.line(books.invoice(), tax=5 * (1 + index % 3), quantity=1 + index % 3)
        bulk_invoice_id = books.invoice(
            exempt=1, customer_id=reseller_id, jurisdiction_id=texas_id
        )
        books.line(bulk_invoice_id, quantity=500 + index % 50)
    large_invoice_id = books.invoice()
    books.line(large_invoice_id, tax=2500, quantity=500)
    discounted_invoice_id = books.invoice()
    books.line(discounted_invoice_id, price=20, tax=10, quantity=10)
    expected_reasons = {
        large_invoice_id: "AMOUNT",
        discounted_invoice_id: "PRICE",
        books.sale(tax=60): "TAX",
        books.sale(exempt=1): "EXEMPTION",
        books.sale(tax=5, jurisdiction_id=texas_id): "DESTINATION",
    }
    ranked = invoice_anomaly_scores(books.ledger(spark))
    assert values(ranked, "anomaly_rank") == list(range(1, 406))
    assert dict(values(ranked, "transaction_id", "main_reason")[:5]) == expected_reasons
