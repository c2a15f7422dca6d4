"""Reference SQL (DuckDB dialect) for the card-transaction jobs."""

DISTINCT_TRANSACTIONS_CTE = """
WITH txns AS (
    SELECT txn_id, any_value(account_id) AS account_id, any_value("timestamp") AS "timestamp",
           any_value(amount) AS amount
    FROM card_transactions GROUP BY txn_id
)
"""

FRAUD_ALERTS_SQL = DISTINCT_TRANSACTIONS_CTE + """
SELECT txn_id, account_id AS id FROM txns
"""

ALERTS_PER_ACCOUNT_SQL = DISTINCT_TRANSACTIONS_CTE + """
SELECT account_id, count(*) AS alerts, min("timestamp") AS first_ms, max("timestamp") AS last_ms
FROM txns GROUP BY account_id
"""

SMALL_THEN_LARGE_SQL = DISTINCT_TRANSACTIONS_CTE + """
, paired AS (
    SELECT *, lag(txn_id) OVER w AS p_txn, lag(amount) OVER w AS p_amount, lag("timestamp") OVER w AS p_ts
    FROM txns WINDOW w AS (PARTITION BY account_id ORDER BY txn_id)
)
SELECT txn_id, account_id, amount, p_txn AS small_txn_id, p_amount AS small_amount
FROM paired WHERE p_amount < 1.00 AND amount > 500.00 AND "timestamp" - p_ts < 60000
"""
