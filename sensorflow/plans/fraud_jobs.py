"""Jobs over card transactions (``card_transactions``).

Redelivered copies share a ``txn_id`` and are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import alerts
from sensorflow.sources.tables import read_table


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``txn_id`` (copies are exact, so any one is the transaction)."""
    return read_table(spark, data_dir, "card_transactions").dropDuplicates(["txn_id"])


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per distinct transaction, carrying its account id."""
    return alerts.fraud_alerts(distinct_transactions(spark, data_dir))


def alerts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: alerts (distinct transactions) and first and last event time."""
    return (
        distinct_transactions(spark, data_dir)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
    )


def small_then_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """A transaction under 1.00 directly followed, within a minute, by one over 500.00."""
    sizes = read_table(spark, data_dir, "card_transactions").select("account_id", "txn_id")
    return alerts.small_then_large(distinct_transactions(spark, data_dir), sizing=sizes)
