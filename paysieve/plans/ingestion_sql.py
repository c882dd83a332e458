"""DuckDB reference SQL for the expected results of the ingestion queries."""

from paysieve.plans.inputs_sql import BASE_CTES
from paysieve.schemas import COMPANY_FLAGS

# `texts` is null for malformed quoting. `f` maps empty fields to null; `raw` also maps NA, N/A and NULL to null.
_PARSED_LINES_CTES = r"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
        if(text[2] = '"', replace(text[3:-2], '""', '"'), text[2:])
        FOR text IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')
    ] END AS texts
    FROM csv_lines WHERE line <> ''
),
headers AS (SELECT dataset, file_name, texts AS names FROM split WHERE line_no = 1),
records AS (
    SELECT *, [nullif(text, '') FOR text IN texts] AS f,
        [if(text IN ('', 'NA', 'N/A', 'NULL'), NULL, text) FOR text IN texts] AS raw
    FROM split LEFT JOIN headers USING (dataset, file_name) WHERE line_no <> 1
)"""


def _is_number(field: str, sql_type: str = "DOUBLE") -> str:
    matches_format = rf"regexp_full_match({field}, '-?\d+(\.\d+)?')"
    return f"({field} IS NULL OR ({matches_format} AND TRY_CAST({field} AS {sql_type}) IS NOT NULL))"


def _is_timestamp(field: str) -> str:
    matches_format = rf"regexp_full_match({field}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')"
    return f"({field} IS NULL OR ({matches_format} AND coalesce(year(TRY_CAST({field} AS TIMESTAMP)) > 0, false)))"


LINE_RECONCILIATION = f"""{_PARSED_LINES_CTES},
judged AS (
    SELECT *,
        len(f) IS DISTINCT FROM coalesce(
            MAP {{'payments': 9, 'companies': 11, 'promotions': 4}}[dataset], len(names), 0) AS malformed,
        CASE dataset
            WHEN 'payments' THEN {_is_number("raw[5]")} AND {_is_timestamp("raw[8]")} AND {_is_timestamp("raw[9]")}
            WHEN 'companies' THEN {" AND ".join(_is_number(f"raw[{i}]") for i in range(5, 10))}
                AND {_is_timestamp("raw[11]")}
            WHEN 'promotions' THEN {_is_number("raw[4]")}
            ELSE true END AS readable
    FROM records
)
SELECT dataset, file_name, count(*) AS data_lines, count(*) FILTER (malformed) AS malformed_lines,
    count(*) FILTER (NOT malformed AND NOT readable) AS bad_value_lines,
    count(*) FILTER (NOT malformed AND readable) AS loaded_rows,
    sum(if(NOT malformed AND readable, len(raw) - list_count(raw), 0))::BIGINT AS null_fields
FROM judged GROUP BY ALL"""

IMPORTED_PAYMENTS = f"""{_PARSED_LINES_CTES}
SELECT f[1] AS dpt_id, f[2] AS dpt_promotion_id, f[3] AS buyer_id, f[4] AS seller_id,
    TRY_CAST(f[5] AS DECIMAL(20, 2)) AS transaction_amount, f[6] AS payment_method_name, f[7] AS payment_provider_name,
    TRY_CAST(f[8] AS TIMESTAMP) AS transaction_created_datetime,
    TRY_CAST(f[9] AS TIMESTAMP) AS transaction_updated_datetime
FROM records
WHERE dataset = 'payments' AND len(f) = 9 AND f[1] IS NOT NULL
    AND {_is_number("f[5]", "DECIMAL(20, 2)")} AND {_is_timestamp("f[8]")} AND {_is_timestamp("f[9]")}
QUALIFY line_id = min(line_id) OVER (PARTITION BY f[1])"""

_FLAG_FIELDS = {
    name: f"f[{position}]" for position, name in enumerate(COMPANY_FLAGS, start=5)
}
_FLAGS = ", ".join(
    f"coalesce(TRY_CAST({field} AS SMALLINT), 0) AS {name}"
    for name, field in _FLAG_FIELDS.items()
)

IMPORTED_COMPANIES = f"""{_PARSED_LINES_CTES}
SELECT f[1] AS company_id, f[2] AS company_kyc_status_name, f[3] AS company_kyb_status_name,
    f[4] AS company_type_group, {_FLAGS}, f[10] AS package_active_name,
    TRY_CAST(f[11] AS TIMESTAMP) AS company_registered_datetime,
    date_sub('day', company_registered_datetime, TIMESTAMP '2024-07-01')::INT AS company_age_days
FROM records
WHERE dataset = 'companies' AND len(f) = 11 AND f[1] IS NOT NULL AND {_is_timestamp("f[11]")}
    AND {" AND ".join(_is_number(field, "SMALLINT") for field in _FLAG_FIELDS.values())}
QUALIFY line_id = min(line_id) OVER (PARTITION BY f[1])"""

REQUEST_COLUMNS = rf"""{_PARSED_LINES_CTES},
cells AS (
    SELECT unnest(names) AS column_name, unnest(raw) AS value, line_id
    FROM records WHERE dataset = 'requests' AND len(raw) = len(names)
)
SELECT column_name,
    CASE WHEN count(value) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(value, '-?\d+')) AND count(TRY_CAST(value AS BIGINT)) = count(value)
             THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?([eE][-+]?\d+)?')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(value) AS value_count, count(line_id) - count(value) AS null_count
FROM (SELECT DISTINCT unnest(names) AS column_name FROM headers WHERE dataset = 'requests')
LEFT JOIN cells USING (column_name) GROUP BY column_name"""

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, if({key} IS NULL, 'null_key', 'repeated_key') AS violation,
        count(*) AS row_count, count(DISTINCT contents) AS version_count
    FROM (SELECT COLUMNS(lambda name: name <> 'row_no') FROM {table}) contents
    GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in (
        ("payments", "dpt_id"),
        ("companies", "company_id"),
        ("promotions", "dpt_promotion_id"),
    )
)

MERGED_PAYMENTS = """
SELECT * EXCLUDE (update_id),
    CASE WHEN update_id IS NULL THEN 'kept' WHEN dpt_id IN (SELECT dpt_id FROM payments) THEN 'updated'
         ELSE 'inserted' END AS action
FROM (FROM payments UNION ALL BY NAME FROM payment_updates)
QUALIFY row_number() OVER (
    PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC NULLS LAST, update_id DESC NULLS LAST) = 1"""

MERGED_COMPANIES = """
SELECT * EXCLUDE (update_id) REPLACE (0::BIGINT AS row_no) FROM (FROM companies UNION ALL BY NAME FROM company_updates)
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY update_id DESC NULLS LAST, row_no) = 1"""

CHANGED_LABELS = f"""{BASE_CTES},
now_flagged AS (
    SELECT company_id FROM (FROM company UNION ALL BY NAME FROM company_updates)
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY update_id DESC NULLS LAST) = 1
        AND 1 IN (user_fraud_flag, blacklist_account_flag)
)
FROM (
    SELECT dpt_id, buyer_id, seller_id, is_fraud AS old_is_fraud,
        (buyer_id IN (FROM now_flagged) OR seller_id IN (FROM now_flagged))::INT AS new_is_fraud
    FROM labelled
)
WHERE old_is_fraud <> new_is_fraud"""
