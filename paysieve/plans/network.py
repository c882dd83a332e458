"""Network queries over screened payments: centrality, fraud exposure and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.graph.edges import (
    account_totals,
    top_edges_by_payment_count,
    with_edge_metrics,
)
from paysieve.graph.network import (
    BETWEENNESS_SOURCES,
    PaymentNetwork,
    top_accounts_by_pagerank,
    top_fraud_accounts_by_pagerank,
)
from paysieve.jobs.network import analyse_network
from paysieve.plans.inputs import Inputs, output_store
from paysieve.schemas import cast_to_double


def network_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's centrality, fraud exposure and component; export the nodes, edges and components."""
    return analyse_network(
        Inputs(spark, data_dir).network(), output_store(spark, output_dir)
    )


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of the buyer-to-seller graph."""
    return cast_to_double(with_edge_metrics(Inputs(spark, data_dir).edges()), "weight")


def top_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5,000 edges by payment count, for network visualisation."""
    return top_edges_by_payment_count(network_edges(spark, data_dir))


def account_degrees_and_hubs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's in-degree, out-degree (as payment counts) and hub flag; write the degree histograms."""
    network = PaymentNetwork(Inputs(spark, data_dir).unlabelled_edges())
    table_builders = {
        "degree_histograms": network.degree_histograms,
        "degree_densities": network.degree_densities,
        "degrees": network.degrees,
    }
    return output_store(spark, output_dir).build_all(table_builders)["degrees"]


def degree_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of account degree (payment count) in 50 equal-width bins, on linear and log scales."""
    return PaymentNetwork(
        Inputs(spark, data_dir).unlabelled_edges()
    ).degree_histograms()


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by payment count."""
    return PaymentNetwork(Inputs(spark, data_dir).unlabelled_edges()).pagerank


def sampled_betweenness(
    spark: SparkSession, data_dir: str, sources: int = BETWEENNESS_SOURCES
) -> DataFrame:
    """Estimate each account's betweenness centrality from sampled source nodes (500 by default)."""
    return PaymentNetwork(
        Inputs(spark, data_dir).unlabelled_edges(), sources
    ).betweenness


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's connected component, numbered by descending size."""
    return PaymentNetwork(Inputs(spark, data_dir).unlabelled_edges()).components


def account_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's fraud exposure across its buyer and seller roles."""
    return account_totals(Inputs(spark, data_dir).edges()).drop(
        "in_degree", "out_degree"
    )


def top_fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by PageRank among those involved in fraud."""
    top_accounts = top_fraud_accounts_by_pagerank(
        Inputs(spark, data_dir).network().accounts_with("pagerank", "betweenness")
    )
    metric_columns = [
        "pagerank",
        "in_degree",
        "out_degree",
        "betweenness",
        "fraud_count",
        "avg_fraud_prob",
    ]
    return top_accounts.select("node", "position", *metric_columns)


def top_pagerank_subgraph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 30
) -> DataFrame:
    """Return the edges among the top `size` accounts by PageRank; write those nodes, including isolated ones."""
    network = Inputs(spark, data_dir).network()
    top_accounts = top_accounts_by_pagerank(
        network.accounts_with("pagerank"), size
    ).select("node", "pagerank", "is_fraud_node")
    return network.links_among(
        output_store(spark, output_dir).write("subgraph_nodes", top_accounts)
    )


def component_fraud_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud metrics for the 20 largest components, flagging those above the overall fraud rate."""
    return Inputs(spark, data_dir).network().component_statistics()


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the payment graph's size, density, components, hubs and fraud counts."""
    return Inputs(spark, data_dir).network().summary()


def peripheral_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk accounts on the network periphery, which centrality rankings miss."""
    return Inputs(spark, data_dir).network().peripheral_risk_accounts()
