"""DuckDB base CTEs and SQL helpers shared by the other `_sql` modules.

Each input table must be registered as a view of the same name. DuckDB evaluates only the CTEs a query references.
"""

BASE_CTES = """
WITH RECURSIVE
company AS (
    SELECT * REPLACE (
            coalesce(company_phone_verified_flag, 0) AS company_phone_verified_flag,
            coalesce(company_email_verified_flag, 0) AS company_email_verified_flag,
            coalesce(user_fraud_flag, 0) AS user_fraud_flag,
            coalesce(testing_account_flag, 0) AS testing_account_flag,
            coalesce(blacklist_account_flag, 0) AS blacklist_account_flag),
        date_diff('microsecond', company_registered_datetime, TIMESTAMP '2024-07-01') / 86400e6 AS age
    FROM companies
    QUALIFY row_no = min(row_no) OVER (PARTITION BY company_id)
),
clean_company AS (
    SELECT * EXCLUDE (row_no, age) REPLACE (
            coalesce(company_type_group, 'Unknown') AS company_type_group,
            if(user_fraud_flag = 1 AND blacklist_account_flag = 0, 1, blacklist_account_flag)
                AS blacklist_account_flag),
        floor(age)::INT AS company_age_days
    FROM company
),
flagged AS (SELECT company_id FROM company WHERE 1 IN (user_fraud_flag, blacklist_account_flag)),
clean AS (
    SELECT DISTINCT * REPLACE (
        coalesce(dpt_promotion_id, 'No Promotion') AS dpt_promotion_id,
        coalesce(transaction_amount, 0) AS transaction_amount,
        coalesce(payment_method_name, 'Unknown') AS payment_method_name,
        coalesce(payment_provider_name, 'Unknown') AS payment_provider_name)
    FROM payments
    WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL
),
labelled AS (
    SELECT *, transaction_amount AS amount, round(transaction_amount, 2) AS booked,
        transaction_created_datetime AS created,
        (buyer_id IN (FROM flagged) OR seller_id IN (FROM flagged))::INT AS is_fraud
    FROM clean
),
modelled AS (FROM labelled WHERE buyer_id <> seller_id),
scored AS (
    SELECT *, (live_score > 0.5)::INT AS fraud_predicted,
        CASE WHEN live_score <= 0 OR live_score > 1 THEN NULL
             WHEN live_score <= 0.3 THEN 'Low' WHEN live_score <= 0.6 THEN 'Medium' ELSE 'High' END AS risk_level
    FROM modelled JOIN screening_scores USING (dpt_id)
),
measured AS (
    SELECT dpt_id, amount::DOUBLE AS x,
        count(*) OVER (PARTITION BY buyer_id, seller_id) AS transaction_count,
        count(*) OVER (PARTITION BY buyer_id, dpt_promotion_id) AS promo_usage_count_buyer,
        count(*) OVER (PARTITION BY seller_id, dpt_promotion_id) AS promo_usage_count_seller,
        lag(created) OVER (PARTITION BY buyer_id ORDER BY created NULLS LAST, dpt_id) AS previous,
        coalesce(date_diff('microsecond', previous, created), 0) / 6e7 AS time_diff_minutes
    FROM labelled
),
standardised AS (
    SELECT *, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3,
        (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS transaction_amount_scaled,
        (x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0) AS transaction_amount_standardized,
        (transaction_count - avg(transaction_count) OVER ())
            / nullif(stddev(transaction_count) OVER (), 0) AS relationship_score_z,
        (time_diff_minutes - avg(time_diff_minutes) OVER ())
            / nullif(stddev(time_diff_minutes) OVER (), 0) AS time_diff_minutes_zscore,
        (promo_usage_count_buyer - avg(promo_usage_count_buyer) OVER ())
            / nullif(stddev(promo_usage_count_buyer) OVER (), 0) AS promo_exploit_z_buyer,
        (promo_usage_count_seller - avg(promo_usage_count_seller) OVER ())
            / nullif(stddev(promo_usage_count_seller) OVER (), 0) AS promo_exploit_z_seller
    FROM measured
),
features AS (
    SELECT *, (x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))::INT AS is_outlier_iqr,
        if(relationship_score_z > 3, 1, 0) AS relationship_anomaly,
        if(time_diff_minutes < 15, 1, 0) AS is_burst,
        if(time_diff_minutes_zscore > 3, 1, 0) AS is_unusual_gap,
        if(time_diff_minutes = 0, 1, 1 / ln(1 + time_diff_minutes)) AS burst_intensity,
        if(promo_exploit_z_buyer > 3, 1, 0) AS promo_exploit_buyer,
        if(promo_exploit_z_seller > 3, 1, 0) AS promo_exploit_seller
    FROM standardised
),
edges AS (
    SELECT buyer_id, seller_id, sum(amount) AS weight, count(*) AS tx_count,
        sum(is_fraud)::BIGINT AS fraud_count, sum(live_score) AS score_sum
    FROM scored GROUP BY ALL
),
roles AS (
    SELECT buyer_id AS node, 'BUYER' AS role, * FROM scored
    UNION ALL SELECT seller_id, 'SELLER', * FROM scored
),
nodes AS (
    SELECT node, count(*) FILTER (role = 'SELLER') AS in_degree, count(*) FILTER (role = 'BUYER') AS out_degree,
        count(*) AS degree, sum(is_fraud)::BIGINT AS fraud_count, max(is_fraud) AS is_fraud_node,
        sum(live_score) AS score_sum
    FROM roles GROUP BY ALL
)"""

# Summary statistics for a column named `x`.
SUMMARY_STATISTICS = """count(x) AS value_count, avg(x) AS mean, stddev(x) AS stddev, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
    if(count(x) > 2 AND min(x) = max(x), 0, skewness(x)) AS skewness,
    if(count(x) > 3 AND min(x) = max(x), 0, kurtosis(x)) AS kurtosis"""


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for `numerator / denominator`, rounded half away from zero to `scale` decimal places.

    Uses integer arithmetic because DuckDB divides in floating point.
    """
    dividend = f"2 * {10**scale} * abs(({numerator}) * 100000::HUGEINT)::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT * 100000"
    unscaled_value = (
        f"sign({numerator}) * (({dividend} + {divisor}) // (2 * {divisor}))"
    )
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-scale:.{scale}f})"


def histogram_sql(source_sql: str, label: str) -> str:
    """Build equal-width histogram SQL to append to `BASE_CTES`. `source_sql` must return (`label`, bins, x)."""
    return f""",
series({label}, bins, x) AS ({source_sql}),
extent AS (
    SELECT {label}, bins, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high
    FROM series WHERE x IS NOT NULL GROUP BY {label}, bins
),
layout AS (
    SELECT {label}, bins, unnest(range(bins))::INT AS bin, low, high FROM extent
),
bounds AS (
    SELECT *, low + bin * (high - low) / bins AS lower_edge, low + (bin + 1) * (high - low) / bins AS upper_edge
    FROM layout
)
SELECT b.{label}, bin, lower_edge, upper_edge, count(x) AS value_count
FROM bounds b LEFT JOIN series s
    ON s.{label} = b.{label} AND x >= lower_edge AND x < if(bin = b.bins - 1, 'inf'::DOUBLE, upper_edge)
GROUP BY ALL"""
