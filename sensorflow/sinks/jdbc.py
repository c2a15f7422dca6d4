"""Upsert of the latest temperature per sensor into a JDBC table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.rolling import latest_by_key


def upserted_table(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Content of ``temperatures(sensor_id, temperature)`` after the upsert.

    Ids with a reading take the temperature of their last reading in arrival
    order (update or insert); other rows stay as they were, null
    temperatures included.  Ids match exactly.  Both sides have one row per
    id, so the full outer join has no hot key.
    """
    latest = latest_by_key(readings).select(F.col("id").alias("_id"), F.col("temperature").alias("_new"))
    joined = existing.join(latest, existing["sensor_id"] == latest["_id"], "full_outer")
    has_reading = F.col("_id").isNotNull()
    return joined.select(
        F.when(has_reading, F.col("_id")).otherwise(F.col("sensor_id")).alias("sensor_id"),
        F.when(has_reading, F.col("_new")).otherwise(F.col("temperature")).alias("temperature"),
    )


MERGE_STATEMENT = (
    "MERGE INTO {table} t USING {staging} s ON t.sensor_id = s.sensor_id "
    "WHEN MATCHED THEN UPDATE SET temperature = s.temperature "
    "WHEN NOT MATCHED THEN INSERT (sensor_id, temperature) VALUES (s.sensor_id, s.temperature)"
)
# The same for MySQL, which needs a unique key on sensor_id.
MYSQL_UPSERT_STATEMENT = (
    "INSERT INTO {table} (sensor_id, temperature) SELECT s.sensor_id, s.temperature FROM {staging} s "
    "ON DUPLICATE KEY UPDATE temperature = s.temperature"
)


def write_jdbc_upsert(
    readings: DataFrame,
    url: str,
    execute: Callable[[str], None],
    table: str = "temperatures",
    staging: str = "temperatures_staging",
    properties: dict[str, str] | None = None,
    statement: str = MERGE_STATEMENT,
) -> None:
    """Stage the latest temperature per id, then merge it into ``table`` in one statement.

    The staging table is overwritten from Spark (parallel JDBC inserts, one
    connection per partition) and ``execute`` runs ``statement`` once on
    the database through the caller's client (``MYSQL_UPSERT_STATEMENT`` for
    MySQL).
    Replaying a batch stages the same rows and merges them again, which
    changes nothing.  Needs the database's JDBC driver on the classpath.
    """
    latest = latest_by_key(readings).select(F.col("id").alias("sensor_id"), "temperature")
    writer = latest.write.option("createTableColumnTypes", "sensor_id VARCHAR(255)")
    writer.jdbc(url, staging, mode="overwrite", properties=dict(properties or {}))
    execute(statement.format(table=table, staging=staging))
