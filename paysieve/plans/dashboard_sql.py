"""DuckDB reference SQL defining the expected results of the dashboard queries."""

from paysieve.plans.inputs_sql import BASE_CTES

_MONTHLY_VOLUME = """
year(created)::INT AS year, month(created)::INT AS month, strftime(created, '%b %Y') AS month_name,
count(*) AS total_transactions, sum(amount)::DOUBLE AS total_amount, sum(is_fraud)::BIGINT AS fraud_count,
sum(amount * is_fraud)::DOUBLE AS fraud_amount"""

# All transaction mart columns except `anomaly`, which is model-generated.
RULE_BASED_TRANSACTION_MART = f"""{BASE_CTES}
SELECT dpt_id, buyer_id, seller_id, x AS transaction_amount, transaction_created_datetime, is_fraud,
    live_score::DOUBLE AS fraud_probability, fraud_predicted, risk_level, is_outlier_iqr, transaction_count, is_burst,
    promo_usage_count_buyer, year(created)::INT AS year, month(created)::INT AS month,
    strftime(created, '%b %Y') AS month_name, dayname(created) AS day_of_week, hour(created)::INT AS hour,
    b.company_type_group AS buyer_type, b.company_kyc_status_name AS buyer_kyc, b.company_age_days AS buyer_age_days,
    s.company_type_group AS seller_type, s.company_kyc_status_name AS seller_kyc, s.company_age_days AS seller_age_days,
    if(is_fraud = 1, 'Fraud', 'Normal') AS fraud_label
FROM scored JOIN features USING (dpt_id)
LEFT JOIN clean_company b ON b.company_id = buyer_id LEFT JOIN clean_company s ON s.company_id = seller_id"""

KPI_SUMMARY = f"""{BASE_CTES}
SELECT count(*) AS total_transactions, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_transactions, coalesce(sum(amount * is_fraud), 0)::DOUBLE AS fraud_amount,
    100 * avg(is_fraud) AS fraud_rate_pct, avg(live_score) AS avg_fraud_probability,
    count(*) FILTER (risk_level = 'High') AS high_risk_count,
    count(*) FILTER (risk_level = 'Medium') AS medium_risk_count,
    count(*) FILTER (risk_level = 'Low') AS low_risk_count, count(*) FILTER (is_burst = 1) AS burst_tx_count,
    count(DISTINCT buyer_id) AS unique_buyers, count(DISTINCT seller_id) AS unique_sellers
FROM scored JOIN features USING (dpt_id)"""

MONTHLY_TREND = f"""{BASE_CTES}
SELECT {_MONTHLY_VOLUME}, avg(live_score) AS avg_fraud_prob, count(*) FILTER (risk_level = 'High') AS high_risk_count,
    100 * avg(is_fraud) AS fraud_rate_pct
FROM scored WHERE created IS NOT NULL GROUP BY ALL"""

# Monthly trend columns for the modelled payments that are independent of the scoring model.
MODELLED_MONTHLY_VOLUME = f"""{BASE_CTES}
SELECT {_MONTHLY_VOLUME}, 100 * avg(is_fraud) AS fraud_rate_pct FROM modelled WHERE created IS NOT NULL GROUP BY ALL"""

RISK_HEATMAP = f"""{BASE_CTES}
SELECT company_type_group AS buyer_type, company_kyc_status_name AS buyer_kyc, count(*) AS total_tx,
    sum(is_fraud)::BIGINT AS fraud_count, sum(amount)::DOUBLE AS total_amount, avg(live_score) AS avg_fraud_prob,
    100 * avg(is_fraud) AS fraud_rate_pct
FROM scored JOIN clean_company ON company_id = buyer_id WHERE company_kyc_status_name IS NOT NULL GROUP BY ALL"""
