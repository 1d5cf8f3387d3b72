"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key)`` sends all of a key's rows to one task; a
vehicle followed over months, or one busy stop on one route, can be a large
share of the data.  These helpers window over ``(key, bucket)`` instead, where
the bucket is a coarse, order-preserving function of the sort key (the day or
hour of the timestamp).  That window computes everything a bucket can know on
its own.  What a bucket needs from the earlier ones (the previous row, a
count or a maximum) is found from at most two boundary rows per
``(key, bucket)`` in a second, much smaller window, and stitched back.

The input is shuffled once: both uses of the bucketed window read the same
exchange, which Spark reuses.  NULL keys are replaced by non-NULL surrogate
columns (value with a default, plus an is-NULL flag) so the stitching join is
a plain equi-join on the existing partitioning.  All sort keys are ascending
with NULLs first (Spark's default), and the bucket must be non-decreasing
along that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_seg_bucket"


def _surrogates(df: DataFrame, keys: Sequence[str]) -> tuple[dict[str, Column], list[str]]:
    """Non-NULL stand-ins for the key columns: (value or default, is-NULL flag)."""
    cols: dict[str, Column] = {}
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            default = F.lit("")
        elif isinstance(dtype, (T.DateType, T.TimestampType)):
            default = F.lit(0).cast("timestamp").cast(dtype)
        else:
            default = F.lit(0).cast(dtype)
        cols[f"_seg_k{i}"] = F.coalesce(F.col(k), default)
        cols[f"_seg_n{i}"] = F.col(k).isNull()
    return cols, list(cols)


def _bucketed(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    cols, skeys = _surrogates(df, keys)
    # Rows without a sort key come first.  A bucket that is never NULL keeps Spark from filtering one side of the stitching
    # join for NULLs before the shuffle, which both sides could then no longer share.
    return df.withColumns({_BUCKET: F.coalesce(bucket, F.lit(-(2**63))), **cols}), skeys


def _drop_helpers(df: DataFrame, skeys: Sequence[str], *extra: str) -> DataFrame:
    return df.drop(*skeys, _BUCKET, *extra)


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same keys.

    The first row of each key gets NULLs.  Equivalent to
    ``lag(c).over(Window.partitionBy(keys).orderBy(order))``.
    """
    rows, skeys = _bucketed(df, keys, bucket)
    w = Window.partitionBy(*skeys, _BUCKET).orderBy(*order)
    d = rows.withColumns({
        "_seg_first": F.lag(F.lit(1)).over(w).isNull(),
        "_seg_last": F.lead(F.lit(1)).over(w).isNull(),
        **{prefix + c: F.lag(c).over(w) for c in cols},
    })
    inner = d.where(~F.col("_seg_first"))
    edges = d.where(F.col("_seg_first") | F.col("_seg_last")).drop(*[prefix + c for c in cols])
    # Rows that tie may come in either order after a second sort; a bucket's first row must stay its first.
    we = Window.partitionBy(*skeys).orderBy(_BUCKET, *order, F.col("_seg_first").desc())
    edges = edges.withColumns({prefix + c: F.lag(c).over(we) for c in cols})
    firsts = edges.where(F.col("_seg_first"))
    out = inner.unionByName(firsts)
    return _drop_helpers(out, skeys, "_seg_first", "_seg_last")


def _stitch(d: DataFrame, skeys: Sequence[str], carry: Column, name: str, combine) -> DataFrame:
    """Join each bucket's carry from earlier buckets and combine it into ``name``."""
    per_bucket = d.where(F.col("_seg_rn") == 1).select(*skeys, _BUCKET, F.col("_seg_total"))
    before = Window.partitionBy(*skeys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*skeys, _BUCKET, carry.over(before).alias("_seg_carry"))
    joined = d.join(offsets, [*skeys, _BUCKET], "left")
    return joined.withColumn(name, combine(F.col(name), F.col("_seg_carry")))


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: 1-based position of the row among its keys' rows in ``order``.

    Equivalent to ``row_number()`` over ``partitionBy(keys).orderBy(order)``
    when the order has no ties.
    """
    rows, skeys = _bucketed(df, keys, bucket)
    w = Window.partitionBy(*skeys, _BUCKET).orderBy(*order)
    whole = Window.partitionBy(*skeys, _BUCKET)
    d = rows.withColumns({
        "_seg_rn": F.row_number().over(w), "_seg_total": F.count(F.lit(1)).over(whole), name: F.row_number().over(w),
    })
    out = _stitch(
        d, skeys, F.sum("_seg_total"), name,
        lambda own, carry: (own + F.coalesce(carry, F.lit(0))).cast("int"),
    )
    return _drop_helpers(out, skeys, "_seg_rn", "_seg_total", "_seg_carry")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: maximum of ``value`` over this row and all earlier rows of its keys."""
    rows, skeys = _bucketed(df.withColumn("_seg_value", value), keys, bucket)
    w = (
        Window.partitionBy(*skeys, _BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy(*skeys, _BUCKET)
    d = rows.withColumns({
        name: F.max("_seg_value").over(w),
        "_seg_rn": F.row_number().over(Window.partitionBy(*skeys, _BUCKET).orderBy(*order)),
        "_seg_total": F.max("_seg_value").over(whole),
    })
    out = _stitch(d, skeys, F.max("_seg_total"), name, lambda own, carry: F.greatest(own, carry))
    return _drop_helpers(out, skeys, "_seg_rn", "_seg_total", "_seg_carry", "_seg_value")


def latest_start(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    starts: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the first sort key of the latest row, up to this one, that starts a group.

    The first row of its keys starts one, and so does every row for which
    ``starts`` holds.  It may use ``cols``, the leading columns of ``order``,
    and those of the row before as ``prev_`` columns.
    """
    rows, skeys = _bucketed(df, keys, bucket)
    # Sorted by the keys as well, which are the same within a bucket, both uses below need the same columns and share a shuffle.
    w = Window.partitionBy(*skeys, _BUCKET).orderBy(*keys, *order)
    before = {"prev_" + c: F.lag(c).over(w) for c in cols}
    d = rows.withColumns({"_seg_follows": F.lag(F.lit(1)).over(w).isNotNull(), **before})
    own = F.max(F.when(F.col("_seg_follows") & starts, F.col(order[0])))
    d = d.withColumn(name, own.over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_seg_follows", *before)

    edge = F.struct(*cols)
    we = Window.partitionBy(*skeys).orderBy(_BUCKET)
    edges = d.groupBy(*skeys, _BUCKET).agg(F.min(edge).alias("_seg_first"), F.max(edge).alias("_seg_last"), F.max(name).alias("_seg_own"))
    edges = edges.withColumn("_seg_prev", F.lag("_seg_last").over(we)).select(
        *skeys, _BUCKET, "_seg_own", F.col("_seg_prev").isNull().alias("_seg_new"), "_seg_first.*", *[F.col("_seg_prev")[c].alias("prev_" + c) for c in cols]
    )
    edges = edges.withColumn("_seg_opened", F.when(F.col("_seg_new") | starts, F.col(order[0])))
    earlier = F.max(F.coalesce("_seg_own", "_seg_opened")).over(we.rowsBetween(Window.unboundedPreceding, -1))
    carried = edges.select(*skeys, _BUCKET, F.coalesce("_seg_opened", earlier).alias("_seg_carry"))
    out = d.join(carried, [*skeys, _BUCKET]).withColumn(name, F.coalesce(name, "_seg_carry"))
    return out.select(*df.columns, name)


def day_bucket(ts: str | Column) -> Column:
    """Days since the epoch of an instant: coarse buckets for per-vehicle history."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("long")


def hour_bucket(ts: str | Column) -> Column:
    """Hours since the epoch of an instant: finer buckets for busy daily groups."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(3_600_000_000)).cast("long")
