"""DuckDB reference SQL defining the expected results of the exploration queries."""

from paysieve.plans.inputs_sql import SUMMARY_STATISTICS, BASE_CTES, histogram_sql

_PAIR_COUNTS = """
SELECT buyer_id, seller_id, count(*) AS payment_count FROM payments
WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL"""

_TABLE_PROFILE = """
SELECT '{0}' AS table_name, name AS column_name, (cid + 1)::INT AS position,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM {0}) AS row_count, (count(*) OVER ())::INT AS column_count, null_count
FROM pragma_table_info('{0}') JOIN (
    UNPIVOT (
        SELECT count(if(COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT = 'nan'), 1, NULL))
        FROM {0}
    ) ON COLUMNS(*) INTO NAME name VALUE null_count
) USING (name)"""

COLUMN_PROFILE = " UNION ALL ".join(
    _TABLE_PROFILE.format(table)
    for table in ("payments", "companies", "promotions", "payment_requests")
)

AMOUNT_STATISTICS = f"SELECT {SUMMARY_STATISTICS} FROM (SELECT transaction_amount::DOUBLE AS x FROM payments)"

AMOUNT_HISTOGRAMS = BASE_CTES + histogram_sql(
    """SELECT 'plain', 50, transaction_amount::DOUBLE FROM payments
    UNION ALL SELECT 'log', 50, ln(1 + transaction_amount) FROM payments WHERE transaction_amount > -1""",
    "scale",
)

PAIR_FREQUENCY_HISTOGRAM = "SELECT * EXCLUDE (name) FROM ({})".format(
    BASE_CTES
    + histogram_sql(
        f"SELECT 'pairs', 40, payment_count::DOUBLE FROM ({_PAIR_COUNTS})", "name"
    )
)

DAILY_AMOUNT_SPIKES = """
SELECT *, coalesce(total_amount > avg(total_amount) OVER () + 3 * stddev(total_amount) OVER (), false)
    AS suspicious_spike
FROM (
    SELECT transaction_created_datetime::DATE AS payment_date,
        coalesce(sum(transaction_amount), 0)::DOUBLE AS total_amount
    FROM payments WHERE payment_date IS NOT NULL GROUP BY ALL
)"""

PAYMENT_CHANNEL_COUNTS = """
SELECT dimension, value, count(*) AS payment_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct,
    (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value))::INT AS position
FROM (
    SELECT 'method' AS dimension, payment_method_name AS value FROM payments
    UNION ALL SELECT 'provider', payment_provider_name FROM payments
)
WHERE value IS NOT NULL GROUP BY dimension, value QUALIFY dimension = 'method' OR position <= 10"""

COMPANY_FLAG_RATES = " UNION ALL ".join(
    f"""
    SELECT '{flag}' AS flag, count(*) FILTER ({flag} = 1) AS flagged_count, count({flag}) AS known_count,
        count(*) AS total_rows, 100 * flagged_count / nullif(total_rows, 0) AS pct_of_all,
        100 * flagged_count / nullif(known_count, 0) AS pct_of_known
    FROM companies"""
    for flag in ("user_fraud_flag", "blacklist_account_flag", "testing_account_flag")
)

TOP_PAIR_FREQUENCY = f"""
SELECT *, (row_number() OVER (ORDER BY payment_count DESC, buyer_id, seller_id))::INT AS position
FROM ({_PAIR_COUNTS}) QUALIFY position <= 10"""

TOP_PROMOTION_USAGE = """
SELECT dpt_promotion_id AS promotion_id, count(*) AS usage_count,
    (row_number() OVER (ORDER BY count(*) DESC, dpt_promotion_id))::INT AS position,
    (SELECT avg(if(dpt_promotion_id IS NULL, 100, 0)) FROM payments) AS no_promotion_pct
FROM payments WHERE dpt_promotion_id IS NOT NULL GROUP BY dpt_promotion_id QUALIFY position <= 10"""

RAW_DATA_SUMMARY = f"""
WITH pairs AS ({_PAIR_COUNTS})
SELECT count(*) AS total_transactions,
    (SELECT count(*) FROM companies) AS total_companies,
    (SELECT count(*) FROM promotions) AS total_promotions,
    (SELECT count(*) FROM payment_requests) AS total_requests,
    min(transaction_created_datetime)::DATE AS first_date, max(transaction_created_datetime)::DATE AS last_date,
    avg(transaction_amount) AS mean_amount, median(transaction_amount::DOUBLE) AS median_amount,
    (SELECT 100 * avg(user_fraud_flag) FROM companies) AS fraud_flag_pct,
    (SELECT 100 * avg(blacklist_account_flag) FROM companies) AS blacklist_pct,
    (SELECT count(*) FROM pairs) AS pair_count,
    (SELECT max(payment_count) FROM pairs) AS max_pair_count,
    (SELECT median(payment_count) FROM pairs) AS median_pair_count,
    avg(if(dpt_promotion_id IS NULL, 100, 0)) AS no_promotion_pct,
    (SELECT count(*) FROM ({DAILY_AMOUNT_SPIKES}) WHERE suspicious_spike) AS spike_days
FROM payments"""
