"""DuckDB reference SQL defining the expected results of the warehouse queries."""

from paysieve.plans.inputs_sql import BASE_CTES, rounded_ratio_sql

_FRAUD_PCT = rounded_ratio_sql("100 * sum(is_fraud)", "count(*)", 2)
_MEAN_SCORE = rounded_ratio_sql("sum(live_score)", "count(*)", 4)
_FRAUD_COUNT = "count(*) FILTER (is_fraud = 1)"
_PARTY_JOINS = """
LEFT JOIN company buyer ON buyer.company_id = buyer_id LEFT JOIN company seller ON seller.company_id = seller_id"""

WAREHOUSE_ROW_COUNTS = f"""{BASE_CTES}
SELECT tbl, kept AS row_count, offered - kept AS rejected_rows
FROM (
    SELECT 'dim_company', count(DISTINCT company_id), count(*) FROM companies
    UNION ALL SELECT 'dim_promotion', count(DISTINCT nullif(dpt_promotion_id, '')), count(*) FROM promotions
    UNION ALL SELECT 'fact_transactions', count(DISTINCT dpt_id), count(*) FROM payments
    UNION ALL SELECT 'fraud_predictions', count(*), count(*) FROM scored
    UNION ALL SELECT 'network_nodes', count(*), count(*) FROM nodes
    UNION ALL SELECT 'network_edges', count(*), count(*) FROM edges
) counted(tbl, kept, offered)"""

# All prediction table columns except `anomaly`, which comes from a trained model.
RULE_BASED_PREDICTIONS = f"""{BASE_CTES}
SELECT dpt_id, buyer_id, seller_id, booked AS transaction_amount, transaction_created_datetime,
    is_fraud::SMALLINT AS is_fraud, live_score AS fraud_probability, fraud_predicted::SMALLINT AS fraud_predicted,
    risk_level, transaction_count, is_burst::SMALLINT AS is_burst, is_outlier_iqr::SMALLINT AS is_outlier_iqr,
    promo_usage_count_buyer, coalesce(relationship_score_z, 0)::DECIMAL(10, 6) AS relationship_score_z,
    coalesce(floor(buyer.age), 0)::INT AS buyer_company_age_days,
    if(seller.age < 0, NULL, coalesce(floor(seller.age), 0))::INT AS seller_company_age_days
FROM scored JOIN features USING (dpt_id) {_PARTY_JOINS}"""

TRANSACTION_DETAIL = f"""{BASE_CTES}
SELECT dpt_id, buyer_id, seller_id, transaction_amount, transaction_created_datetime,
    date_trunc('month', created)::TIMESTAMP AS transaction_month, year(created)::INT AS year,
    month(created)::INT AS month, dayofweek(created)::INT AS day_of_week, hour(created)::INT AS hour,
    is_fraud, fraud_probability, fraud_predicted, risk_level, is_burst, is_outlier_iqr, transaction_count,
    relationship_score_z, buyer.company_type_group AS buyer_type, buyer.company_kyc_status_name AS buyer_kyc,
    buyer.user_fraud_flag::SMALLINT AS buyer_fraud_flag, buyer.blacklist_account_flag::SMALLINT AS buyer_blacklist,
    buyer_company_age_days, seller.company_type_group AS seller_type, seller.company_kyc_status_name AS seller_kyc,
    seller.user_fraud_flag::SMALLINT AS seller_fraud_flag, seller_company_age_days
FROM (SELECT *, transaction_created_datetime AS created FROM ({RULE_BASED_PREDICTIONS})) {_PARTY_JOINS}"""

FRAUD_PAIRS = f"""{BASE_CTES}
SELECT buyer_id, seller_id, tx_count, fraud_count, {rounded_ratio_sql("fraud_count", "tx_count", 5)} AS fraud_rate,
    round(weight, 2) AS total_amount, {rounded_ratio_sql("score_sum", "tx_count", 5)} AS fraud_prob_avg,
    buyer.company_type_group AS buyer_type, seller.company_type_group AS seller_type,
    buyer.company_kyc_status_name AS buyer_kyc,
    CASE WHEN fraud_rate > 0.5 AND tx_count > 10 THEN 'HIGH RISK' WHEN fraud_rate > 0.2 THEN 'MEDIUM RISK'
         ELSE 'LOW RISK' END AS pair_risk_label
FROM edges {_PARTY_JOINS} WHERE fraud_count > 0"""

TOP_HIGH_RISK_PAIRS = f"""
SELECT buyer_id, seller_id, tx_count, fraud_count, {rounded_ratio_sql("100 * fraud_count", "tx_count", 2)} AS fraud_rate_pct,
    {rounded_ratio_sql("total_amount", "1000000", 2)} AS total_amount_million, pair_risk_label,
    (row_number() OVER (ORDER BY fraud_count / tx_count DESC, tx_count DESC, buyer_id, seller_id))::INT AS position
FROM ({FRAUD_PAIRS}) WHERE tx_count > 10 AND 2 * fraud_count > tx_count QUALIFY position <= 10"""

# All flagged account columns except PageRank, which is computed iteratively.
UNRANKED_FLAGGED_ACCOUNTS = f"""{BASE_CTES}
SELECT company_id, company_type_group, company_kyc_status_name, company_kyb_status_name,
    user_fraud_flag::SMALLINT AS user_fraud_flag, blacklist_account_flag::SMALLINT AS blacklist_account_flag,
    package_active_name, trunc(age)::INT AS company_age_days, in_degree, out_degree, degree AS network_fraud_count,
    {rounded_ratio_sql("score_sum", "degree", 5)} AS avg_fraud_prob,
    CASE WHEN user_fraud_flag = 0 THEN 'BLACKLIST ONLY' WHEN blacklist_account_flag = 0 THEN 'FRAUD ONLY'
         ELSE 'FRAUD + BLACKLIST' END AS account_status
FROM company SEMI JOIN flagged USING (company_id) LEFT JOIN nodes ON node = company_id"""

FLAGGED_ACCOUNT_SUMMARY = f"""
SELECT account_status, count(*) AS account_count,
    {rounded_ratio_sql("sum(company_age_days)", "count(company_age_days)", 0)}::INT AS avg_age_days,
    avg(avg_fraud_prob) AS avg_fraud_prob
FROM ({UNRANKED_FLAGGED_ACCOUNTS}) GROUP BY account_status"""

MONTHLY_FRAUD_TREND = f"""{BASE_CTES}
SELECT date_trunc('month', created)::TIMESTAMP AS month, strftime(created, '%b %Y') AS month_label,
    count(*) AS total_transactions, sum(booked) AS total_amount, {_FRAUD_COUNT} AS fraud_count,
    sum(booked * is_fraud) AS fraud_amount, {_FRAUD_PCT} AS fraud_rate_pct, {_MEAN_SCORE} AS avg_fraud_prob,
    count(*) FILTER (risk_level = 'High') AS high_risk_count,
    count(*) FILTER (risk_level = 'Medium') AS medium_risk_count
FROM scored GROUP BY ALL"""

RISK_BY_COMPANY_TYPE = f"""{BASE_CTES}
SELECT company_type_group AS buyer_type, company_kyc_status_name AS buyer_kyc, count(*) AS total_tx,
    {_FRAUD_COUNT} AS fraud_count, {_FRAUD_PCT} AS fraud_rate_pct, {_MEAN_SCORE} AS avg_fraud_prob,
    sum(booked) AS total_amount
FROM scored LEFT JOIN company ON company_id = buyer_id GROUP BY ALL"""

SIZEABLE_COMPANY_TYPE_RISK = f"{RISK_BY_COMPANY_TYPE} HAVING count(*) >= 10"

JUNE_2023_FRAUD_REPORT = f"""
WITH trend AS ({MONTHLY_FRAUD_TREND})
UNPIVOT (
    SELECT 'June      2023' AS "Period",
        coalesce(june.total_transactions, 0)::TEXT AS "Total Transactions",
        coalesce(june.fraud_count, 0)::TEXT AS "Fraud Transactions",
        coalesce(june.fraud_rate_pct::TEXT, '0') AS "Fraud Rate (%)",
        coalesce(may.fraud_rate_pct::TEXT, 'N/A') AS "Prev Month Rate (%)",
        coalesce((june.fraud_rate_pct - may.fraud_rate_pct)::TEXT, 'N/A') AS "MoM Change (%)",
        format('{{:,}}', round(coalesce(june.total_amount, 0))::BIGINT) AS "Total Amount (IDR)",
        format('{{:,}}', round(coalesce(june.fraud_amount, 0))::BIGINT) AS "Fraud Amount (IDR)",
        coalesce(june.high_risk_count, 0)::TEXT AS "High Risk Count"
    FROM (VALUES ('Jun 2023', 'May 2023')) period(reported, earlier)
    LEFT JOIN trend june ON june.month_label = reported LEFT JOIN trend may ON may.month_label = earlier
) ON COLUMNS(*) INTO NAME metric VALUE value"""

PROMOTION_MISUSE = f"""{BASE_CTES}
SELECT buyer_id, count(*) AS promo_usage_count, sum(booked) AS total_amount, {_FRAUD_COUNT} AS fraud_count,
    {_FRAUD_PCT} AS fraud_rate, {_MEAN_SCORE} AS avg_fraud_prob,
    company_type_group AS company_type, company_kyc_status_name AS kyc_status,
    CASE WHEN sum(live_score) > 0.6 * count(*) THEN 'HIGH RISK' WHEN sum(live_score) > 0.3 * count(*) THEN 'MEDIUM RISK'
         ELSE 'LOW RISK' END AS risk_label
FROM scored JOIN measured USING (dpt_id) LEFT JOIN company ON company_id = buyer_id
WHERE promo_usage_count_buyer >= 5 GROUP BY ALL"""

TOP_PROMOTION_MISUSERS = f"""
SELECT *, (row_number() OVER (ORDER BY promo_usage_count DESC, buyer_id))::INT AS position
FROM ({PROMOTION_MISUSE}) QUALIFY position <= 20"""

# All high-risk account columns except PageRank, which is computed iteratively.
UNRANKED_HIGH_RISK_ACCOUNTS = f"""{BASE_CTES}
SELECT node AS account_id, role, count(*) AS total_tx, {_FRAUD_COUNT} AS fraud_tx, {_FRAUD_PCT} AS fraud_rate_pct,
    {_MEAN_SCORE} AS avg_fraud_prob, sum(booked) AS total_amount,
    CASE WHEN user_fraud_flag = 1 AND blacklist_account_flag = 1 THEN 'FRAUD + BLACKLIST'
         WHEN user_fraud_flag = 1 THEN 'FRAUD FLAGGED' WHEN blacklist_account_flag = 1 THEN 'BLACKLISTED'
         ELSE 'ML DETECTED' END AS account_status
FROM roles LEFT JOIN company ON company_id = node
GROUP BY ALL HAVING count(*) >= 3 AND sum(live_score - 0.6) >= 0"""

FRAUD_OVERVIEW = f"""{BASE_CTES}
SELECT count(*) AS total_transactions, {_FRAUD_COUNT} AS fraud_count, {_FRAUD_PCT} AS fraud_rate_pct,
    {rounded_ratio_sql("sum(booked)", "1000000000", 2)} AS total_amount_billion,
    {rounded_ratio_sql("sum(booked * is_fraud)", "1000000000", 2)} AS fraud_amount_billion
FROM scored"""

RISK_LEVEL_DISTRIBUTION = f"""{BASE_CTES}
SELECT risk_level, count(*) AS tx_count, {rounded_ratio_sql("100 * count(*)", "(SELECT count(*) FROM scored)", 2)} AS pct,
    {rounded_ratio_sql("100 * sum(live_score)", "count(*)", 2)} AS avg_fraud_prob_pct,
    {rounded_ratio_sql("sum(booked)", "1000000", 2)} AS total_amount_million,
    coalesce(list_position(['High', 'Medium'], risk_level), 3) AS sort_order
FROM scored GROUP BY risk_level"""

CATALOG_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count, {column_count} AS column_count FROM ({query})"
    for name, kind, column_count, query in (
        ("vw_transaction_detail", "view", 27, TRANSACTION_DETAIL),
        ("vw_top_fraud_pairs", "view", 11, FRAUD_PAIRS),
        ("vw_flagged_accounts", "view", 14, UNRANKED_FLAGGED_ACCOUNTS),
        ("vw_monthly_fraud_trend", "view", 10, MONTHLY_FRAUD_TREND),
        ("vw_risk_by_company_type", "view", 7, RISK_BY_COMPANY_TYPE),
        ("fn_monthly_fraud_report", "function", 2, JUNE_2023_FRAUD_REPORT),
        ("fn_promo_misuse_detection", "function", 9, PROMOTION_MISUSE),
        ("fn_high_risk_accounts", "function", 9, UNRANKED_HIGH_RISK_ACCOUNTS),
    )
)
