"""DuckDB reference SQL for the expected results of the deterministic network queries."""

from paysieve.plans.inputs_sql import BASE_CTES, histogram_sql

_COMPONENT_CTES = f"""{BASE_CTES},
arcs AS (SELECT buyer_id AS here, seller_id AS there FROM edges UNION SELECT seller_id, buyer_id FROM edges),
smallest(node, member) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT there, min(changed.member)
    FROM smallest changed JOIN arcs ON here = changed.node JOIN recurring.smallest known ON known.node = there
    WHERE changed.member < known.member GROUP BY there
),
components AS (
    SELECT node, dense_rank() OVER (ORDER BY component_size DESC, member) - 1 AS component_id, component_size
    FROM (SELECT *, count(*) OVER (PARTITION BY member) AS component_size FROM smallest)
),
largest AS (
    SELECT component_id, component_size AS node_count, count(*) AS tx_count, sum(is_fraud)::BIGINT AS fraud_count,
        avg(is_fraud) AS fraud_rate, sum(amount)::DOUBLE AS total_amount,
        avg(is_fraud) > (SELECT avg(is_fraud) FROM scored) AS is_high_fraud
    FROM scored JOIN components ON node = seller_id WHERE component_id < 20 GROUP BY component_id, component_size
)"""

NETWORK_EDGES = f"""{BASE_CTES}
SELECT buyer_id, seller_id, weight::DOUBLE AS weight, tx_count, fraud_count,
    score_sum / tx_count AS fraud_prob_avg, fraud_count / tx_count AS fraud_rate
FROM edges"""

TOP_NETWORK_EDGES = (
    f"{NETWORK_EDGES} ORDER BY tx_count DESC, buyer_id, seller_id LIMIT 5000"
)

ACCOUNT_DEGREES_AND_HUBS = f"""{BASE_CTES}
SELECT node, in_degree, out_degree, degree, degree > quantile_cont(degree, 0.99) OVER () + 1e-9 AS is_hub FROM nodes"""

DEGREE_HISTOGRAMS = BASE_CTES + histogram_sql(
    "SELECT 'plain', 50, degree::DOUBLE FROM nodes UNION ALL SELECT 'log', 50, ln(1 + degree) FROM nodes",
    "scale",
)

ACCOUNT_FRAUD_EXPOSURE = f"""{BASE_CTES}
SELECT node, degree AS payment_count, fraud_count, score_sum / degree AS avg_fraud_prob, is_fraud_node FROM nodes"""

CONNECTED_COMPONENTS = f"{_COMPONENT_CTES} FROM components"

COMPONENT_FRAUD_STATISTICS = f"{_COMPONENT_CTES} FROM largest"

# All account metrics except PageRank and betweenness, which are computed iteratively.
ACCOUNT_MEASURES = f"""{_COMPONENT_CTES}
SELECT node, in_degree, out_degree, fraud_count, score_sum / degree AS avg_fraud_prob, is_fraud_node, component_id
FROM nodes JOIN components USING (node)"""

NETWORK_SUMMARY = f"""{_COMPONENT_CTES}
SELECT count(*) AS node_count, (SELECT count(*) FROM edges) AS edge_count,
    coalesce((SELECT count(*) FROM edges) / nullif(count(*) * (count(*) - 1), 0), 0) AS density,
    (SELECT count(*) FROM edges WHERE fraud_count > 0) AS fraud_edge_count,
    count(*) FILTER (fraud_count > 0) AS fraud_node_count, count(DISTINCT component_id) AS component_count,
    max(component_size) AS largest_component, min(component_size) AS smallest_component,
    (SELECT count(*) FROM largest WHERE is_high_fraud) AS high_fraud_components,
    count(*) FILTER (degree > (SELECT quantile_cont(degree, 0.99) + 1e-9 FROM nodes)) AS hub_count
FROM nodes JOIN components USING (node)"""
