"""DuckDB reference SQL for the expected results of the cleaning and feature queries."""

from paysieve.operators.feature_review import (
    CORRELATED_FEATURES,
    RELATIONSHIP_FEATURES,
    WARNING_FLAGS,
)
from paysieve.operators.labels import PARTY_ATTRIBUTES
from paysieve.plans.inputs_sql import SUMMARY_STATISTICS, BASE_CTES, histogram_sql
from paysieve.schemas import ROLES

_PARTY_COLUMNS = ", ".join(
    f"{role}.{name} AS {role}_{name}" for name in PARTY_ATTRIBUTES for role in ROLES
)
_PARTY_JOINS = """
LEFT JOIN clean_company buyer ON buyer.company_id = buyer_id
LEFT JOIN clean_company seller ON seller.company_id = seller_id"""

CLEANING_REPORT = """
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows_in, count(*) AS rows_out,
    4 * count(*) - count(dpt_promotion_id) - count(transaction_amount) - count(payment_method_name)
        - count(payment_provider_name) AS filled_values
FROM (SELECT DISTINCT * FROM payments WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL)
UNION ALL
SELECT 'companies', (SELECT count(*) FROM companies), count(*),
    6 * count(*) - count(company_type_group) - count(company_phone_verified_flag) - count(company_email_verified_flag)
        - count(user_fraud_flag) - count(testing_account_flag) - count(blacklist_account_flag)
FROM companies WHERE row_no IN (SELECT min(row_no) FROM companies GROUP BY company_id)
UNION ALL
SELECT 'promotions', count(*), count(*),
    3 * count(*) - count(dpt_promotion_id) - count(promotion_code) - count(promotion_name)
FROM promotions
UNION ALL
SELECT 'payment_requests', count(*), count(*), 0 FROM payment_requests"""

CLEAN_PAYMENTS = f"""{BASE_CTES}
SELECT clean.* REPLACE (x AS transaction_amount), is_outlier_iqr FROM clean JOIN features USING (dpt_id)"""

CLEAN_COMPANIES = f"{BASE_CTES} FROM clean_company"

AMOUNT_SCALING = f"""{BASE_CTES}
SELECT dpt_id, x AS transaction_amount, transaction_amount_scaled, transaction_amount_standardized FROM features"""

PAIR_RELATIONSHIP_SCORES = f"""{BASE_CTES}
SELECT dpt_id, buyer_id, seller_id, (buyer_id = seller_id)::INT AS is_self_transaction,
    transaction_count, relationship_score_z, relationship_anomaly
FROM clean JOIN features USING (dpt_id)"""

BUYER_BURST_FEATURES = f"""{BASE_CTES}
SELECT dpt_id, buyer_id, time_diff_minutes, is_burst, is_unusual_gap, burst_intensity, time_diff_minutes_zscore
FROM clean JOIN features USING (dpt_id)"""

PROMOTION_EXPLOITATION = f"""{BASE_CTES}
SELECT dpt_id, dpt_promotion_id, promo_usage_count_buyer, promo_usage_count_seller,
    promo_exploit_z_buyer, promo_exploit_buyer, promo_exploit_z_seller, promo_exploit_seller
FROM clean JOIN features USING (dpt_id)"""

LABELLED_PAYMENTS = f"""{BASE_CTES}
SELECT dpt_id, buyer_id, seller_id, {_PARTY_COLUMNS}, is_fraud FROM labelled {_PARTY_JOINS}"""

# All payment feature columns except `anomaly`, which comes from a fitted model.
RULE_BASED_FEATURES = f"""{BASE_CTES}
SELECT dpt_id, dpt_promotion_id, buyer_id, seller_id, x AS transaction_amount, payment_method_name,
    payment_provider_name, transaction_created_datetime, transaction_updated_datetime, is_outlier_iqr,
    (buyer_id = seller_id)::INT AS is_self_transaction, transaction_count, relationship_score_z, relationship_anomaly,
    time_diff_minutes, is_burst, is_unusual_gap, burst_intensity, promo_usage_count_buyer, promo_usage_count_seller,
    promo_exploit_z_buyer, promo_exploit_buyer, promo_exploit_z_seller, promo_exploit_seller,
    transaction_amount_scaled, time_diff_minutes_zscore, {_PARTY_COLUMNS}, is_fraud
FROM labelled JOIN features USING (dpt_id) {_PARTY_JOINS}"""

BUYER_SELLER_SUMMARY = f"""{BASE_CTES}
SELECT buyer_id, seller_id, transaction_count, sum(amount)::DOUBLE AS total_amount, avg(amount) AS avg_amount,
    sum(is_burst)::BIGINT AS burst_count, sum(is_fraud)::BIGINT AS fraud_count,
    relationship_score_z, relationship_anomaly
FROM modelled JOIN features USING (dpt_id) GROUP BY ALL"""

FEATURE_HISTOGRAMS = BASE_CTES + histogram_sql(
    """SELECT 'transaction_count', 40, transaction_count::DOUBLE FROM measured
    UNION ALL SELECT 'time_diff_minutes', 50, least(time_diff_minutes, 120) FROM measured
    UNION ALL SELECT 'promo_usage_count_buyer', 40,
        least(promo_usage_count_buyer, quantile_cont(promo_usage_count_buyer, 0.99) OVER ()) FROM measured
    UNION ALL SELECT 'promo_usage_count_seller', 40,
        least(promo_usage_count_seller, quantile_cont(promo_usage_count_seller, 0.99) OVER ()) FROM measured""",
    "feature",
)

RELATIONSHIP_STATISTICS = BASE_CTES + " UNION ALL ".join(
    f"\nSELECT '{name}' AS feature, {SUMMARY_STATISTICS} FROM (SELECT {name}::DOUBLE AS x FROM features)"
    for name in RELATIONSHIP_FEATURES
)

CASHBACK_EXPOSURE = f"""{BASE_CTES},
terms AS (FROM promotions QUALIFY row_no = min(row_no) OVER (PARTITION BY dpt_promotion_id)),
uses AS (
    SELECT *, transaction_promo_cashback_amount AS cashback_per_use, (buyer_id = seller_id)::INT AS is_self
    FROM labelled LEFT JOIN terms USING (dpt_promotion_id) WHERE dpt_promotion_id <> 'No Promotion'
)
SELECT dpt_promotion_id, count(*) AS usage_count, sum(is_fraud)::BIGINT AS fraud_count,
    sum(is_self)::BIGINT AS self_payment_count, promotion_name, cashback_per_use,
    sum(cashback_per_use) AS total_cashback, sum(cashback_per_use * is_fraud) AS fraud_cashback,
    sum(cashback_per_use * is_self) AS self_payment_cashback
FROM uses GROUP BY ALL"""

FEATURE_FLAG_RATES = BASE_CTES + " UNION ALL ".join(f"""
    SELECT '{flag}' AS flag, count(*) FILTER ({flag} = 1) AS flagged_count, count(*) AS total_rows,
        100 * avg({flag}) AS flagged_pct
    FROM features""" for flag in WARNING_FLAGS)

TOP_ANOMALOUS_PAIRS = f"""{BASE_CTES}
SELECT *, (row_number() OVER (ORDER BY transaction_count DESC, buyer_id, seller_id))::INT AS position
FROM (
    SELECT DISTINCT buyer_id, seller_id, transaction_count
    FROM clean JOIN features USING (dpt_id) WHERE relationship_anomaly = 1
)
QUALIFY position <= 10"""

_RULE_BASED_COLUMNS = [name for name in CORRELATED_FEATURES if name != "anomaly"]

FEATURE_CORRELATIONS = f"""{BASE_CTES},
cells AS (
    SELECT dpt_id, unnest({_RULE_BASED_COLUMNS}) AS feature, unnest([{", ".join(_RULE_BASED_COLUMNS)}]::DOUBLE[]) AS value
    FROM (SELECT *, x AS transaction_amount FROM features)
),
correlated AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (dpt_id) GROUP BY a.feature, b.feature
)
FROM (SELECT feature_a, unnest({_RULE_BASED_COLUMNS}) AS feature_b FROM unnest({_RULE_BASED_COLUMNS}) names(feature_a))
LEFT JOIN correlated USING (feature_a, feature_b)"""

LABEL_BREAKDOWN = f"""{BASE_CTES}
SELECT (SELECT count(*) FROM clean) AS rows_before,
    (SELECT count(*) FROM clean WHERE buyer_id = seller_id) AS rows_dropped,
    count(*) AS rows_after, count(*) FILTER (is_fraud = 1) AS fraud_count, 100 * avg(is_fraud) AS fraud_rate_pct,
    count(*) FILTER (buyer.user_fraud_flag = 1) AS buyer_fraud_count,
    count(*) FILTER (seller.user_fraud_flag = 1) AS seller_fraud_count,
    count(*) FILTER (buyer.blacklist_account_flag = 1) AS buyer_blacklist_count,
    count(*) FILTER (seller.blacklist_account_flag = 1) AS seller_blacklist_count
FROM modelled {_PARTY_JOINS}"""

AMOUNT_BOX_BY_LABEL = f"""{BASE_CTES},
logs AS (SELECT is_fraud, ln(1 + amount) AS v FROM labelled WHERE amount > -1),
boxes AS (
    SELECT is_fraud, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM logs GROUP BY is_fraud
)
SELECT is_fraud, count(*) AS value_count, q1, median, q3,
    min(v) FILTER (v >= low) AS lower_whisker, max(v) FILTER (v <= high) AS upper_whisker,
    count(*) FILTER (v < low) AS low_outliers, count(*) FILTER (v > high) AS high_outliers
FROM logs JOIN boxes USING (is_fraud) GROUP BY ALL"""
