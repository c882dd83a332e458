"""DuckDB reference SQL for the expected results of the deterministic modelling queries."""

from paysieve.plans.features_sql import RULE_BASED_FEATURES
from paysieve.plans.inputs_sql import BASE_CTES
from paysieve.schemas import MODEL_FEATURES

_ZERO_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}"
    for name in MODEL_FEATURES
    if name != "anomaly"
)

# All feature matrix columns except `anomaly`, which comes from a fitted model.
RULE_BASED_MATRIX = f"SELECT dpt_id, {_ZERO_FILLED_FEATURES}, is_fraud FROM ({RULE_BASED_FEATURES}) WHERE is_self_transaction = 0"

CLASS_WEIGHTS = f"""{BASE_CTES},
classes AS (
    SELECT is_fraud, count(*) AS class_rows, count(*) - round(count(*) / 5)::BIGINT AS train_rows
    FROM modelled GROUP BY is_fraud
)
SELECT *, avg(train_rows) OVER () / train_rows AS balanced_weight,
    coalesce((SELECT train_rows FROM classes WHERE is_fraud = 0), 0) / train_rows AS boosting_weight
FROM classes"""

# History-based features for each payment update, excluding that payment's previous version from the history.
UPDATE_COUNTS_AND_GAPS = f"""{BASE_CTES},
updates AS (
    SELECT DISTINCT update_id, dpt_id, buyer_id, seller_id, coalesce(dpt_promotion_id, 'No Promotion') AS promotion,
        transaction_created_datetime AS created,
        (buyer_id IN (FROM flagged) OR seller_id IN (FROM flagged))::INT AS is_fraud
    FROM payment_updates WHERE buyer_id <> seller_id
)
SELECT update_id, u.dpt_id,
    1e0 + count(*) FILTER (h.buyer_id = u.buyer_id AND h.seller_id = u.seller_id) AS transaction_count,
    1e0 + count(*) FILTER (h.buyer_id = u.buyer_id AND dpt_promotion_id = promotion) AS promo_usage_count_buyer,
    1e0 + count(*) FILTER (h.seller_id = u.seller_id AND dpt_promotion_id = promotion) AS promo_usage_count_seller,
    coalesce(min(date_diff('microsecond', h.created, u.created)) FILTER (
        h.buyer_id = u.buyer_id AND (h.created < u.created OR h.created = u.created AND h.dpt_id < u.dpt_id)
    ), 0) / 6e7 AS time_diff_minutes,
    u.is_fraud
FROM updates u LEFT JOIN labelled h ON h.dpt_id <> u.dpt_id AND (h.buyer_id = u.buyer_id OR h.seller_id = u.seller_id)
GROUP BY update_id, u.dpt_id, u.is_fraud"""
