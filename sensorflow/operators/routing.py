"""Stateless projections, filters, routes and stream merges."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
ALL = "all"
FREEZING = "freezing alert"
MAIN = "main"


def project_id(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return readings.select(*keep, "id")


def project_pair(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each reading mapped to ``(id, temperature)``."""
    return readings.select(*keep, "id", "temperature")


def filter_id_prefix(readings: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose id starts with ``prefix`` (case-sensitive, no wildcards)."""
    return readings.filter(F.col("id").startswith(prefix))


def route_by_temperature(readings: DataFrame, above: float = 30.0) -> DataFrame:
    """Tag each reading ``high`` when temperature > ``above``, else ``low``."""
    return readings.withColumn("route", F.when(F.col("temperature") > above, F.lit(HIGH)).otherwise(F.lit(LOW)))


def select_routes(routed: DataFrame, *routes: str) -> DataFrame:
    """The rows of the named routes (each row once, even when several are named)."""
    return routed.filter(F.col("route").isin(list(routes)))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate same-typed tables by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, frames)


def union_routes(routed: DataFrame) -> DataFrame:
    """Union of stream high, stream low and stream all, with a ``source`` column.

    Every row appears twice: once from its own route, once from ``all``.
    Computed in one pass (one generated pair per row) instead of scanning the
    routed table three times.
    """
    return routed.select(
        F.explode(F.array(F.col("route"), F.lit(ALL))).alias("source"), *[c for c in routed.columns if c != "route"]
    )


def connect_status(routed: DataFrame, warning: str = "warning", healthy: str = "healthy") -> DataFrame:
    """High rows as ``(id, temperature, warning)``, low rows as ``(id, healthy)``.

    Both mapped sides share one table with a null temperature on the low side.
    """
    high = F.col("route") == HIGH
    keep = [c for c in routed.columns if c not in ("route", "temperature", "timestamp")]
    return routed.select(
        *keep,
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit(warning)).otherwise(F.lit(healthy)).alias("status"),
    )


def freezing_split(readings: DataFrame, below: float = 32.0) -> DataFrame:
    """Each reading tagged with the output it goes to, and the alert text.

    Below ``below``: output ``freezing alert`` with message
    ``FreezingAlert for <id>``; otherwise output ``main`` and a null message.
    """
    cold = F.col("temperature") < below
    return readings.select(
        "*",
        F.when(cold, F.lit(FREEZING)).otherwise(F.lit(MAIN)).alias("output"),
        F.when(cold, F.concat(F.lit("FreezingAlert for "), F.col("id"))).alias("message"),
    )


def freezing_outputs(readings: DataFrame, below: float = 32.0) -> tuple[DataFrame, DataFrame]:
    """The main output (readings at or above ``below``) and the side output (alert messages)."""
    main = readings.filter(~(F.col("temperature") < below))
    alerts = readings.filter(F.col("temperature") < below).select(
        *[c for c in readings.columns if c not in ("temperature", "timestamp")],
        F.concat(F.lit("FreezingAlert for "), F.col("id")).alias("message"),
    )
    return main, alerts
