"""DuckDB reference SQL for the expected output of the streaming jobs once all input has been processed."""

from paysieve.plans.inputs_sql import BASE_CTES

LABELLED_PAYMENTS = f"""{BASE_CTES}
SELECT * EXCLUDE (amount, booked, created, is_fraud) REPLACE (amount::DOUBLE AS transaction_amount),
    (buyer_id = seller_id)::INT AS is_self_transaction, is_fraud
FROM labelled"""

BUYER_BURSTS = f"""{BASE_CTES},
runs AS (
    SELECT *, count(*) FILTER (time_diff_minutes >= 15) OVER (PARTITION BY buyer_id ORDER BY created) AS run
    FROM labelled JOIN measured USING (dpt_id) WHERE created IS NOT NULL
)
SELECT buyer_id, min(created) AS burst_start, max(created) AS burst_end, count(*) AS payment_count,
    sum(amount)::DOUBLE AS total_amount
FROM runs GROUP BY buyer_id, run HAVING count(*) > 1"""

DAILY_FRAUD_TOTALS = f"""{BASE_CTES},
days AS (
    SELECT created::DATE AS payment_date, count(*) AS payment_count, sum(amount)::DOUBLE AS total_amount,
        sum(is_fraud)::BIGINT AS fraud_count, sum(amount * is_fraud)::DOUBLE AS fraud_amount
    FROM modelled WHERE created IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(total_amount > avg(total_amount) OVER () + 3 * stddev(total_amount) OVER (), false)
    AS suspicious_spike
FROM days"""
