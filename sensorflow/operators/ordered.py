"""Order-dependent running values per key, safe against hot keys.

Rolling folds, running sums, "previous value" comparisons and running maxima
all need each key's rows in order.  A plain ``Window.partitionBy(key)`` puts
every row of a key into one task, which stalls when one key holds a large
share of the data.  ``ordered_scan`` splits such keys:

1. ``key_cuts`` finds where to cut every key that holds more than
   ``rows_per_block`` rows, so that its blocks are consecutive in order and
   hold about equally many rows, however unevenly the order values lie.
2. A window over ``(key, block)`` computes block-local values in one
   balanced shuffle.
3. Per-block totals (count, sum, max, last, first) are aggregated from the
   same shuffled rows, turned into prefixes over the few blocks of each split
   key, and broadcast back to the rows of ``(key, block)``.

When no key is heavy, a single window over the key does the whole job.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BLOCK_CONF = "sensorflow.ordered.rowsPerBlock"
DEFAULT_ROWS_PER_BLOCK = 2_000_000
# Blocks over all keys: beyond this many, blocks grow, so the broadcast cuts stay at a few megabytes.
MAX_BLOCKS = 100_000
# Sampled order values per block; the sample only places the cuts.
SAMPLES_PER_BLOCK = 64

_CONST_KEY = "_scan_key"
_SUB = "_scan_block"
_HEAVY = "_scan_heavy"
_COPY = "_scan_copy"
_AT = "_scan_at"


class KeyCuts(NamedTuple):
    """Where heavy keys are cut: key columns and ``_cuts``, sorted order values (None if no key is heavy)."""

    table: DataFrame | None
    most: int


def _order_value(df: DataFrame, order: Sequence[str]) -> Column:
    """The order columns as one comparable struct, instants as numbers."""
    parts = []
    for i, name in enumerate(order):
        part = F.col(name)
        if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
            part = F.unix_micros(part.cast("timestamp"))
        elif isinstance(df.schema[name].dataType, T.DateType):
            part = F.unix_date(part)
        parts.append(part.alias(f"o{i}"))
    return F.struct(*parts)


def key_cuts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_block: int | None = None
) -> KeyCuts:
    """Cut every key with more than about ``rows_per_block`` rows into blocks of that size.

    The cuts are taken at equal steps of a sample of each key's order values,
    so a burst of rows is cut as finely as it is dense.  A table of at most
    ``rows_per_block`` rows has no such key and is only counted.
    """
    if rows_per_block is None:
        rows_per_block = int(df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, str(DEFAULT_ROWS_PER_BLOCK)))
    total = df.count()
    if total <= rows_per_block:
        return KeyCuts(None, 0)
    rows_per_block = max(rows_per_block, math.ceil(total / MAX_BLOCKS))
    share = min(1.0, SAMPLES_PER_BLOCK / rows_per_block)
    step = max(1, round(rows_per_block * share))
    values = df.select(*keys, _order_value(df, order).alias(_AT))
    if share < 1:
        values = values.where(F.rand(1) < share)  # unlike sample(), done before the other columns are computed
    numbered = values.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(_AT)))
    cuts = (
        numbered.filter(F.col("_n") % step == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(_AT)).alias("_cuts"))
    )
    rows = cuts.collect()  # at most about MAX_BLOCKS order values in all
    if not rows:
        return KeyCuts(None, 0)
    return KeyCuts(df.sparkSession.createDataFrame(rows, cuts.schema), max(len(row["_cuts"]) for row in rows))


def _block(at: Column, cuts: Column, most: int) -> Column:
    """How many of the sorted ``cuts`` are not above ``at``, by binary search; 0 where there are none."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(most.bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(cuts, found + step - 1) <= at, found + step).otherwise(found)
    )


def _non_null(col: Column, dtype: T.DataType) -> Column:
    """A value never null, equal for equal non-null inputs (nulls are told apart by a flag)."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(col, F.lit(""))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(col, F.lit(0).cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    return F.coalesce(col.cast("string"), F.lit(""))


def _eq_null_safe(df: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(F.col(f"{prefix}{k}"))
        cond = term if cond is None else cond & term
    return cond


def _drop_copies(df: DataFrame, parts: Sequence[str], copy_key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row of each group of copies, found inside the partitioning on ``parts``.

    Hash partitioning on ``parts`` already clusters every ``parts + copy_key``
    group, so this window adds a sort but no shuffle.
    """
    w = Window.partitionBy(*parts, *copy_key).orderBy(*order)
    return df.withColumn(_COPY, F.row_number().over(w)).filter(F.col(_COPY) == 1).drop(_COPY)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    position: str | None = "pos",
    sums: Mapping[str, str] | None = None,
    maxes_before: Mapping[str, str] | None = None,
    lags: Mapping[str, str] | None = None,
    firsts: Mapping[str, str] | None = None,
    rows_per_block: int | None = None,
    sizing: DataFrame | None = None,
    cuts: KeyCuts | None = None,
    copy_key: Sequence[str] | None = None,
) -> DataFrame:
    """Append running values computed over each key's rows in ``order``.

    ``order`` must be unique within a key.  With ``keys`` empty the whole
    table is one sequence.  Output columns (names are the mapping keys):

    - ``position``: 1-based position of the row within its key
    - ``sums[name] = col``: sum of ``col`` over the key's rows up to and
      including this one
    - ``maxes_before[name] = col``: max of ``col`` over strictly earlier rows
      (null for the first row)
    - ``lags[name] = col``: ``col`` of the previous row (null for the first)
    - ``firsts[name] = col``: ``col`` of the key's first row

    ``sizing`` optionally gives a cheaper table with the same keys and order
    columns (for instance, rows before exact copies are removed); it is only
    used to find where heavy keys are cut, where approximate counts suffice.
    ``cuts`` passes on what ``key_cuts`` found before for the same keys and
    order, so that several scans size their input once.

    ``copy_key`` names columns whose equal values mark copies of one row (a
    redelivered message, say); copies must also agree on ``keys`` and
    ``order``.  One row of each is kept, removed inside the scan's own
    shuffle: the input is hash-partitioned once on the scan's partitioning
    and the copies are dropped there, instead of in a shuffle of their own.
    """
    sums = dict(sums or {})
    maxes_before = dict(maxes_before or {})
    lags = dict(lags or {})
    firsts = dict(firsts or {})
    keys = list(keys)
    order = list(order)
    base_columns = df.columns
    if not keys:
        df = df.withColumn(_CONST_KEY, F.lit(0))
        keys = [_CONST_KEY]
    if cuts is None:
        sized = df if sizing is None else sizing
        if keys == [_CONST_KEY]:
            sized = sized.withColumn(_CONST_KEY, F.lit(0))
        cuts = key_cuts(sized, keys, order, rows_per_block)

    upto = Window.unboundedPreceding, Window.currentRow
    if cuts.table is None:
        if copy_key:
            df = _drop_copies(df.repartition(*keys), keys, copy_key, order)
        w = Window.partitionBy(*keys).orderBy(*order)
        extra = []
        if position:
            extra.append(F.row_number().over(w).alias(position))
        extra += [F.sum(c).over(w.rowsBetween(*upto)).alias(n) for n, c in sums.items()]
        extra += [
            F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(n) for n, c in maxes_before.items()
        ]
        extra += [F.lag(c).over(w).alias(n) for n, c in lags.items()]
        extra += [F.first(c).over(w.rowsBetween(*upto)).alias(n) for n, c in firsts.items()]
        return df.select(*base_columns, *extra)

    # Heavy keys present: block-local window plus per-block prefixes.
    layout = cuts.table.select(*[F.col(k).alias(f"_layout_{k}") for k in keys], "_cuts")
    # Non-null stand-ins for the keys: the window, the block totals and the
    # join then all use plain equality on the same columns, so the join
    # reuses the window's partitioning instead of shuffling the rows again.
    stand_ins = {}
    for i, k in enumerate(keys):
        stand_ins[f"_kv{i}"] = _non_null(F.col(k), df.schema[k].dataType)
        stand_ins[f"_kn{i}"] = F.col(k).isNull()
    parts = [*stand_ins, _SUB]
    blocked = (
        df.join(F.broadcast(layout), _eq_null_safe(df, keys, "_layout_"), "left")
        .withColumns({_SUB: _block(_order_value(df, order), F.col("_cuts"), cuts.most), _HEAVY: F.col("_cuts").isNotNull()})
        .drop(*[f"_layout_{k}" for k in keys], "_cuts")
        .withColumns(stand_ins)
        .repartition(*parts)
    )
    if copy_key:
        blocked = _drop_copies(blocked, parts, copy_key, order)

    w = Window.partitionBy(*parts).orderBy(*order)
    local = blocked.select(
        *blocked.columns,
        F.row_number().over(w).alias("_lpos"),
        *[F.sum(c).over(w.rowsBetween(*upto)).alias(f"_ls_{n}") for n, c in sums.items()],
        *[
            F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_lm_{n}")
            for n, c in maxes_before.items()
        ],
        *[F.lag(c).over(w).alias(f"_ll_{n}") for n, c in lags.items()],
        *[F.first(c).over(w.rowsBetween(*upto)).alias(f"_lf_{n}") for n, c in firsts.items()],
    )

    # The totals keep each block's last row whole.  They then read the same
    # columns as the window, so Spark computes and shuffles the rows once for both.
    ordinal = F.struct(*order)
    blocks = blocked.groupBy(*parts).agg(
        F.max(_HEAVY).alias("_bheavy"),
        F.count(F.lit(1)).alias("_bn"),
        F.max_by(F.struct(*base_columns), ordinal).alias("_blast"),
        *[F.sum(c).alias(f"_bs_{n}") for n, c in sums.items()],
        *[F.max(c).alias(f"_bm_{n}") for n, c in maxes_before.items()],
        *[F.min_by(c, ordinal).alias(f"_bf_{n}") for n, c in firsts.items()],
    ).filter(F.col("_bheavy") & F.col("_blast").isNotNull())
    wb = Window.partitionBy(*stand_ins).orderBy(_SUB)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(
        *[F.col(c).alias(f"_p{c}") for c in parts],
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_ppos"),
        *[F.sum(f"_bs_{n}").over(before).alias(f"_ps_{n}") for n in sums],
        *[F.max(f"_bm_{n}").over(before).alias(f"_pm_{n}") for n in maxes_before],
        *[F.lag(F.col("_blast")[c]).over(wb).alias(f"_pl_{n}") for n, c in lags.items()],
        *[F.first(f"_bf_{n}").over(wb.rowsBetween(*upto)).alias(f"_pf_{n}") for n in firsts],
    ).filter(F.col(f"_p{_SUB}") > 0)
    join_cond = F.col(_HEAVY)
    for c in parts:
        join_cond = join_cond & (F.col(c) == F.col(f"_p{c}"))
    # A key's first block has nothing before it; the others are at most about MAX_BLOCKS.
    joined = local.join(F.broadcast(prefix), join_cond, "left")
    extra = []
    if position:
        extra.append((F.coalesce("_ppos", F.lit(0)) + F.col("_lpos")).alias(position))
    extra += [(F.coalesce(F.col(f"_ps_{n}"), F.lit(0)) + F.col(f"_ls_{n}")).alias(n) for n in sums]
    extra += [F.greatest(F.col(f"_pm_{n}"), F.col(f"_lm_{n}")).alias(n) for n in maxes_before]
    extra += [F.when(F.col("_lpos") == 1, F.col(f"_pl_{n}")).otherwise(F.col(f"_ll_{n}")).alias(n) for n in lags]
    extra += [F.when(F.col(f"_p{_SUB}").isNull(), F.col(f"_lf_{n}")).otherwise(F.col(f"_pf_{n}")).alias(n) for n in firsts]
    return joined.select(*base_columns, *extra)
