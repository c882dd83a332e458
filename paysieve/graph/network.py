"""Centrality, fraud exposure and connected components of the accounts in a payment network."""

from __future__ import annotations

from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import DEFAULT_SEED, fraction, deterministic_uniform
from paysieve.functions.risk import HIGH_RISK_THRESHOLD
from paysieve.graph.betweenness import betweenness
from paysieve.graph.components import connected_components
from paysieve.graph.edges import account_totals
from paysieve.graph.links import with_endpoint_values
from paysieve.graph.pagerank import pagerank
from paysieve.operators.distributions import (
    estimate_densities,
    compute_histograms,
    plain_and_log_scales,
)
from paysieve.operators.joins import join_lookup
from paysieve.operators.ordering import top_n, with_position
from paysieve.operators.quantiles import exact_quantiles
from paysieve.schemas import PAIR_KEYS, ROLES
from paysieve.scratch import materialize, materialize_with_metrics
from paysieve.session import run_concurrently

BETWEENNESS_SOURCES = 500
# An account is a hub if its total payment count (made and received) exceeds this quantile.
HUB_QUANTILE = 0.99
LARGEST_COMPONENTS = 20
DEGREE_BINS = 50


class PaymentNetwork:
    """Payment graph built from `edge_totals`. Each metric is materialized on first use and then reused."""

    def __init__(
        self,
        edge_totals: DataFrame,
        source_count: int = BETWEENNESS_SOURCES,
        seed: int = DEFAULT_SEED,
    ) -> None:
        self._spark = edge_totals.sparkSession
        self._source_count = source_count
        self._seed = seed
        self.edges = materialize(edge_totals, compact=True)
        indexed_accounts = account_totals(self.edges).withColumn(
            "id", F.monotonically_increasing_id()
        )
        self._accounts, metrics = materialize_with_metrics(
            indexed_accounts, compact=True, accounts=F.count("*")
        )
        self.node_count: int = metrics["accounts"]

    @property
    def accounts(self) -> DataFrame:
        """Incoming and outgoing payment totals per account, with fraud exposure across both roles."""
        return self._accounts.drop("id")

    @property
    def pagerank(self) -> DataFrame:
        """PageRank per account, with edges weighted by payment count."""
        return self._named(self._pagerank)

    @property
    def betweenness(self) -> DataFrame:
        """Betweenness centrality estimated from a deterministic uniform sample of sources, flagged by `is_source`."""
        return self._named(self._betweenness)

    @property
    def components(self) -> DataFrame:
        """Connected component per account, numbered from 0 by descending size, with ties broken by smallest member."""
        return self._members.drop("id")

    def accounts_with(self, *metrics: str) -> DataFrame:
        """Join `accounts` with any of 'pagerank', 'betweenness' and 'components', computed concurrently."""
        # All three metrics depend on the indexed edges, so materialize those before starting the threads.
        edges = self._links
        metric_attributes = {
            "pagerank": "_pagerank",
            "betweenness": "_betweenness",
            "components": "_components",
        }
        metric_dfs = run_concurrently(
            edges.sparkSession,
            *[partial(getattr, self, metric_attributes[name]) for name in metrics],
        )
        return materialize(
            reduce(
                lambda left, right: left.join(right, "id"), metric_dfs, self._accounts
            ).drop("id")
        )

    def degrees(self, hub_quantile: float = HUB_QUANTILE) -> DataFrame:
        """Return each account's in-degree, out-degree and total degree, counted in payments, with a hub flag."""
        degree = F.col("payment_count")
        [[hub_threshold]] = exact_quantiles(self._accounts, [degree], [hub_quantile])
        is_hub = degree > F.lit(hub_threshold)
        return self._accounts.select(
            "node",
            "in_degree",
            "out_degree",
            degree.alias("degree"),
            is_hub.alias("is_hub"),
        )

    def degree_histograms(self, bins: int = DEGREE_BINS) -> DataFrame:
        """Compute histograms of total degree on linear and log scales."""
        return compute_histograms(
            self._accounts, plain_and_log_scales(F.col("payment_count")), bins, "scale"
        )

    def degree_densities(self) -> DataFrame:
        """Estimate the density curves to overlay on `degree_histograms`."""
        return estimate_densities(
            self._accounts, plain_and_log_scales(F.col("payment_count")), label="scale"
        )

    def component_statistics(self, count: int = LARGEST_COMPONENTS) -> DataFrame:
        """Aggregate volume and fraud for the largest components, flagging those above the network-wide fraud rate."""
        largest_components = self.components.filter(
            F.col("component_id") < count
        ).withColumnRenamed("node", "buyer_id")
        sums = [
            F.sum(name).alias(name) for name in ("tx_count", "fraud_count", "weight")
        ]
        fraud_rate = fraction(F.col("fraud_count"), F.col("tx_count"))
        overall_rate = self.edges.agg(*sums).select(fraud_rate).scalar()
        # Both endpoints of a payment are in the same component, so joining on the buyer is sufficient.
        buyer_totals = (
            self.edges.groupBy("buyer_id")
            .agg(*sums)
            .join(largest_components, "buyer_id")
        )
        component_totals = buyer_totals.groupBy(
            "component_id", F.col("component_size").alias("node_count")
        ).agg(*sums)
        return component_totals.select(
            "component_id",
            "node_count",
            "tx_count",
            "fraud_count",
            fraud_rate.alias("fraud_rate"),
            F.col("weight").cast("double").alias("total_amount"),
            (fraud_rate > overall_rate).alias("is_high_fraud"),
        )

    def summary(self) -> DataFrame:
        """Return a single-row summary of the network's size, density, components, hubs and fraud."""
        component_size = F.col("component_size")
        count_with_fraud = F.count_if(F.col("fraud_count") > 0)
        components, degrees = run_concurrently(
            self._spark, lambda: self.components, self.degrees
        )
        edge_count, fraud_edge_count = self.edges.agg(
            F.count("*"), count_with_fraud
        ).first()
        possible_edges = self.node_count * (self.node_count - 1)
        return components.agg(
            F.zeroifnull(F.max("component_id") + 1).alias("component_count"),
            F.max(component_size).alias("largest_component"),
            F.min(component_size).alias("smallest_component"),
        ).select(
            F.lit(self.node_count).cast("bigint").alias("node_count"),
            F.lit(edge_count).cast("bigint").alias("edge_count"),
            F.lit(edge_count / possible_edges if possible_edges else 0.0).alias(
                "density"
            ),
            F.lit(fraud_edge_count).cast("bigint").alias("fraud_edge_count"),
            self._accounts.agg(count_with_fraud).scalar().alias("fraud_node_count"),
            "*",
            self.component_statistics()
            .agg(F.count_if("is_high_fraud"))
            .scalar()
            .alias("high_fraud_components"),
            degrees.agg(F.count_if("is_hub")).scalar().alias("hub_count"),
        )

    def peripheral_risk_accounts(
        self, probability_threshold: float = HIGH_RISK_THRESHOLD
    ) -> DataFrame:
        """Find accounts with fraud and a high mean fraud probability but below-average PageRank, which a top-N list would miss."""
        is_high_risk = (F.col("fraud_count") > 0) & (
            F.col("avg_fraud_prob") > probability_threshold
        )
        is_peripheral = F.col("pagerank") * self.node_count < 1
        flagged_accounts = self.accounts.filter(is_high_risk).join(
            self.pagerank.filter(is_peripheral), "node"
        )
        return flagged_accounts.select(
            "node", "pagerank", "payment_count", "fraud_count", "avg_fraud_prob"
        )

    def links_among(self, ranked_accounts: DataFrame) -> DataFrame:
        """Return the edges of the subgraph induced by `ranked_accounts`, with each endpoint's PageRank and fraud flag."""
        edges = self.edges
        node_columns = ("pagerank", "is_fraud_node")
        for role, other_role in (ROLES, reversed(ROLES)):
            endpoints = ranked_accounts.select("node", *node_columns).toDF(
                f"{role}_id", *[f"{role}_{name}" for name in node_columns]
            )
            edges = join_lookup(
                edges, endpoints, [f"{role}_id"], spread=f"{other_role}_id", how="inner"
            )
        return edges.select(
            *PAIR_KEYS,
            "tx_count",
            *[f"{role}_{name}" for name in node_columns for role in ROLES],
        )

    @cached_property
    def _pagerank(self) -> DataFrame:
        return pagerank(self._links)

    @cached_property
    def _betweenness(self) -> DataFrame:
        sampled_accounts = self._accounts.orderBy(
            deterministic_uniform("sources", self._seed, "node"), "node"
        ).limit(self._source_count)
        sources = [row.id for row in sampled_accounts.select("id").collect()]
        source_flags = F.broadcast(
            sampled_accounts.select("id", F.lit(True).alias("is_source"))
        )
        scores = (
            betweenness(self._links, sources)
            .join(source_flags, "id", "left")
            .fillna({"is_source": False})
        )
        return scores.select("id", "is_source", "betweenness")

    @property
    def _components(self) -> DataFrame:
        return self._members.drop("node")

    @cached_property
    def _members(self) -> DataFrame:
        members = materialize(
            self._accounts.select("id", "node").join(
                connected_components(self._links), "id"
            )
        )
        component_sizes = members.groupBy("label").agg(
            F.count("*").alias("component_size"), F.min("node").alias("first_node")
        )
        ranked_components = with_position(
            component_sizes,
            [F.desc("component_size"), "first_node"],
            "component_id",
            start=0,
        )
        return join_lookup(members, ranked_components, ["label"], spread="id").select(
            "id", "node", "component_id", "component_size"
        )

    @cached_property
    def _links(self) -> DataFrame:
        """Edges keyed by numeric node ids, which are much more compact than account ids."""
        edges = self.edges.select(*PAIR_KEYS, "tx_count").toDF("src", "dst", "weight")
        indexed_edges = with_endpoint_values(
            edges, self._accounts.select("node", "id"), "id"
        )
        return materialize(
            indexed_edges.selectExpr("src_id AS src", "dst_id AS dst", "weight")
        )

    def _named(self, metrics_by_id: DataFrame) -> DataFrame:
        return self._accounts.select("id", "node").join(metrics_by_id, "id").drop("id")


def top_accounts_by_pagerank(ranked_accounts: DataFrame, count: int) -> DataFrame:
    """Return the top `count` accounts by PageRank, with their `position`."""
    return top_n(ranked_accounts, [F.desc("pagerank"), "node"], count)


def top_fraud_accounts_by_pagerank(
    ranked_accounts: DataFrame, count: int = 10
) -> DataFrame:
    """Apply `top_accounts_by_pagerank` to the accounts involved in fraud."""
    return top_accounts_by_pagerank(
        ranked_accounts.filter(F.col("is_fraud_node") == 1), count
    )
