"""Warehouse load jobs, views and reports built from screened payments.

Each standalone view or report is computed directly from the input tables, using only the features and
network metrics it needs. The result is the same as querying a loaded warehouse.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.risk import HIGH_RISK_THRESHOLD
from paysieve.graph.edges import account_totals, edge_totals, with_edge_metrics
from paysieve.graph.network import PaymentNetwork
from paysieve.jobs import catalog
from paysieve.jobs.warehouse import hand_over_predictions, load_warehouse
from paysieve.operators import briefing, cleaning, reports, views, warehouse
from paysieve.operators.features import add_counts
from paysieve.operators.labels import with_live_score
from paysieve.plans.inputs import AS_OF, Inputs, filter_screened, output_store
from paysieve.schemas import (
    AMOUNT,
    CREATED,
    FRAUD_PREDICTIONS,
    LIVE_SCORE,
    PAIR_KEYS,
    ROLES,
)
from paysieve.scratch import materialize
from paysieve.session import run_concurrently
from paysieve.sources.tables import read_datasets

# Reporting period of the standard monthly report.
REPORT_YEAR = 2023
REPORT_MONTH = 6


def warehouse_load_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recreate and load the six typed tables, enforcing key constraints, and return their row counts."""
    predictions, network = _build_predictions_and_network(
        Inputs(spark, data_dir, as_of)
    )
    nodes = network.accounts_with("pagerank", "betweenness")
    raw = read_datasets(spark, data_dir)
    store = output_store(spark, output_dir)
    return load_warehouse(
        raw, predictions, nodes, with_edge_metrics(network.edges), store, as_of
    )


def prediction_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export screened payments as a wide CSV, import it into the warehouse, and return the typed table."""
    return hand_over_predictions(
        _build_screened_features(Inputs(spark, data_dir, as_of)),
        output_store(spark, output_dir),
    )


def report_catalog_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish five SQL views and three reports, run the standard queries, and list the published objects."""
    inputs = Inputs(spark, data_dir, as_of)
    predictions, network = _build_predictions_and_network(inputs)
    builders = {
        "fraud_predictions": lambda: warehouse.build_prediction_table(predictions),
        "dim_company": lambda: materialize(inputs.dim_company()),
        "network_nodes": lambda: warehouse.build_node_table(
            network.accounts_with("pagerank")
        ),
        "network_edges": lambda: warehouse.build_edge_table(
            with_edge_metrics(network.edges)
        ),
    }
    catalog.publish_catalog(
        spark, dict(zip(builders, run_concurrently(spark, *builders.values())))
    )
    return catalog.run_standard_queries(
        output_store(spark, output_dir), REPORT_YEAR, REPORT_MONTH
    )


def transaction_detail_view(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each screened payment with its score, features, calendar fields, and buyer and seller attributes."""
    inputs = Inputs(spark, data_dir, as_of)
    enriched = filter_screened(
        inputs.described_features(inputs.dim_company(), views.DETAIL_BUYER, LIVE_SCORE)
    )
    company_columns = [
        f"{role}_{name}" for role in ROLES for name in views.DETAIL_BUYER
    ]
    return views.transaction_detail(
        warehouse.build_prediction_table(enriched, company_columns),
        inputs.dim_company(),
    )


def fraud_pairs_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer-seller pairs with at least one fraudulent payment, with company types and a risk label."""
    inputs = Inputs(spark, data_dir)
    return views.fraud_pairs(
        materialize(_edges(inputs).filter(F.col("fraud_count") > 0)),
        inputs.dim_company(),
    )


def flagged_accounts_view(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return fraud-flagged or blacklisted companies with their network centrality and fraud exposure."""
    inputs = Inputs(spark, data_dir, as_of)
    nodes = warehouse.build_node_table(inputs.network().accounts_with("pagerank"))
    return views.flagged_accounts(inputs.dim_company(), nodes)


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume, fraud metrics and risk level counts by month."""
    return views.monthly_fraud_trend(_build_predictions(Inputs(spark, data_dir)))


def risk_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by the buyer's company type and KYC status."""
    inputs = Inputs(spark, data_dir)
    return views.risk_by_company_type(_build_predictions(inputs), inputs.dim_company())


def sizeable_company_type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `risk_by_company_type` for groups with at least ten payments."""
    return briefing.rank_company_types_by_fraud_rate(
        risk_by_company_type(spark, data_dir)
    )


def standard_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `monthly_fraud_report` for the standard reporting period, June 2023."""
    return monthly_fraud_report(spark, data_dir, REPORT_YEAR, REPORT_MONTH)


def monthly_fraud_report(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return nine formatted fraud report rows for a month (default: current), including month-over-month change."""
    today = date.today()
    year = year or today.year
    month = month or today.month
    inputs = Inputs(spark, data_dir)
    first_day = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    payments = inputs.payments.filter(
        F.col(CREATED).between(F.add_months(first_day, -1), F.add_months(first_day, 1))
    )
    screened = filter_screened(
        with_live_score(cleaning.prepare_payments(payments), inputs.scores)
    )
    return reports.monthly_fraud_report(
        warehouse.build_prediction_table(inputs.labelled(screened)), year, month
    )


def promo_misuse_report(
    spark: SparkSession, data_dir: str, threshold: int = reports.MISUSE_THRESHOLD
) -> DataFrame:
    """Return buyers who used the same promotion at least `threshold` times, with fraud metrics and a risk label."""
    inputs = Inputs(spark, data_dir)
    labelled = materialize(
        inputs.labelled(inputs.prepared("dpt_promotion_id", AMOUNT, LIVE_SCORE))
    )
    predictions = warehouse.build_prediction_table(
        filter_screened(add_counts(labelled, "promo_usage_count_buyer"))
    )
    return reports.promotion_misuse(predictions, inputs.dim_company(), threshold)


def top_promo_misusers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 buyers in `promo_misuse_report` by payment count."""
    return briefing.top_promotion_misusers(promo_misuse_report(spark, data_dir))


def high_risk_accounts(
    spark: SparkSession,
    data_dir: str,
    min_probability: float = HIGH_RISK_THRESHOLD,
    min_payments: int = reports.MIN_ACCOUNT_PAYMENTS,
) -> DataFrame:
    """Return buyers and sellers with a high mean fraud probability, with their centrality and flag status."""
    inputs = Inputs(spark, data_dir)
    predictions = materialize(
        _build_predictions(inputs).select(
            *PAIR_KEYS, AMOUNT, "is_fraud", "fraud_probability"
        )
    )
    ranks = PaymentNetwork(edge_totals(predictions)).pagerank
    return reports.high_risk_accounts(
        predictions, inputs.dim_company(), ranks, min_probability, min_payments
    )


def top_high_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk accounts in `high_risk_accounts`."""
    return briefing.top_high_risk_accounts(high_risk_accounts(spark, data_dir))


def fraud_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall fraud rate, with total and fraudulent amounts in billions."""
    return briefing.fraud_overview(_build_predictions(Inputs(spark, data_dir)))


def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of payment counts and amounts by risk level."""
    return briefing.risk_level_distribution(
        warehouse.build_prediction_table(Inputs(spark, data_dir).screened(AMOUNT))
    )


def top_high_risk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten high-risk buyer-seller pairs."""
    return briefing.top_high_risk_pairs(
        views.labelled_fraud_edges(_edges(Inputs(spark, data_dir)))
    )


def flagged_account_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the count, mean age and mean fraud probability of flagged companies by status."""
    inputs = Inputs(spark, data_dir, as_of)
    nodes = warehouse.build_node_table(account_totals(inputs.unlabelled_edges()))
    return briefing.flagged_account_summary(
        views.flagged_with_nodes(inputs.dim_company(), nodes)
    )


def top_pagerank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by PageRank, with their fraud exposure."""
    return briefing.top_pagerank_accounts(
        Inputs(spark, data_dir).network().accounts_with("pagerank")
    )


def _build_predictions(inputs: Inputs) -> DataFrame:
    return warehouse.build_prediction_table(
        inputs.labelled(inputs.screened(AMOUNT, CREATED))
    )


def _build_screened_features(inputs: Inputs) -> DataFrame:
    return filter_screened(inputs.labelled_features(LIVE_SCORE))


def _build_predictions_and_network(inputs: Inputs) -> tuple[DataFrame, PaymentNetwork]:
    """Materialize the unrounded prediction columns of screened payments and build the payment network from them."""
    predictions = materialize(
        _build_screened_features(inputs).select(*FRAUD_PREDICTIONS), compact=True
    )
    return predictions, PaymentNetwork(edge_totals(predictions))


def _edges(inputs: Inputs) -> DataFrame:
    return warehouse.build_edge_table(with_edge_metrics(inputs.edges()))
