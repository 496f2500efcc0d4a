"""Stock on hand from snapshots rolled forward by sales.

Stock at the end of day X is the pair's latest kept snapshot dated <= X,
minus the valid sales dated after that snapshot through X, floored at 0 once;
0 when there is no snapshot.  No table records receipts, so deliveries since
the snapshot are not added.

All single-date and daily estimates come from one timeline per pair: kept
snapshots and valid sales are unioned and ordered by date, a running sum of
sales gives the units sold up to each row, and the last snapshot is carried
forward with ``last(..., ignorenulls=True)``.  Each row then holds the state
until the pair's next row, so a range of days is an explode over that span.
The only shuffle is the one by product and store that the window needs; there
is no range join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.functions.dates import parse_date

PAIR = ["product_id", "branch_id"]


def stock_events(kept_snapshots: DataFrame, valid_sale: DataFrame, through: _dt.date,
                 seed: DataFrame | None = None, seed_day: _dt.date | None = None,
                 since: _dt.date | None = None) -> DataFrame:
    """Per pair, every snapshot and sale row up to ``through`` with the running state.

    With ``seed`` (product_id, branch_id, snapshot_date, open_count: the
    unfloored stock at the end of ``seed_day``), only facts dated after
    ``seed_day`` (or ``since``) are read and each pair starts from its seed row.
    """
    snaps = kept_snapshots.where(F.col("remain_date") <= F.lit(through))
    sales = valid_sale.where(F.col("sale_date") <= F.lit(through))
    if since is not None:
        snaps = snaps.where(F.col("remain_date") >= F.lit(since))
        sales = sales.where(F.col("sale_date") >= F.lit(since))
    snaps = snaps.select(
        *PAIR, F.col("remain_date").alias("day"), F.lit(1).alias("_kind"),
        F.col("remain_count").cast("long").alias("_snap"), F.col("remain_date").alias("_snap_day"),
        F.lit(0).cast("long").alias("_units"),
    )
    sales = sales.select(
        *PAIR, F.col("sale_date").alias("day"), F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("_snap"), F.lit(None).cast("date").alias("_snap_day"),
        F.coalesce(F.col("sale_count").cast("long"), F.lit(0)).alias("_units"),
    )
    events = snaps.unionByName(sales)
    if seed is not None:
        events = events.unionByName(seed.select(
            *PAIR, F.lit(seed_day).alias("day"), F.lit(1).alias("_kind"),
            F.col("open_count").cast("long").alias("_snap"), F.col("snapshot_date").alias("_snap_day"),
            F.lit(0).cast("long").alias("_units"),
        ))
    ordered = Window.partitionBy(*PAIR).orderBy("day", "_kind")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_snap = (F.col("_kind") == 1) & F.col("_snap").isNotNull()
    with_sold = events.withColumn("_sold", F.sum("_units").over(running))
    state = with_sold.select(
        *PAIR, "day", "_kind", "_snap", "_sold",
        F.last(F.when(is_snap, F.col("_snap_day")), ignorenulls=True).over(running).alias("snapshot_date"),
        F.last(F.when(is_snap, F.col("_snap")), ignorenulls=True).over(running).alias("_snap_count"),
        F.last(F.when(is_snap, F.col("_sold")), ignorenulls=True).over(running).alias("_sold_at_snap"),
        F.lead("day").over(ordered).alias("_next_day"),
    )
    open_count = F.col("_snap_count") - (F.col("_sold") - F.col("_sold_at_snap"))
    return state.withColumn("open_count", open_count).withColumn(
        "stock_count",
        F.when(F.col("snapshot_date").isNull(), F.lit(0).cast("long")).otherwise(
            F.greatest(F.lit(0).cast("long"), open_count)
        ),
    )


def daily_stock(kept_snapshots: DataFrame, valid_sale: DataFrame, start: object, end: object,
                seed: DataFrame | None = None, with_open_count: bool = False) -> DataFrame:
    """End-of-day stock for every day of ``start``..``end`` and every pair seen by then.

    ``seed`` is the state at the end of ``start - 1`` (the rows of a stored
    daily stock table for that day); with it, only facts dated ``start`` to
    ``end`` are read.  ``with_open_count`` adds the unfloored stock, which is
    what a later run needs as its seed.
    """
    first, last = parse_date(start), parse_date(end)
    if last < first:
        raise ValueError(f"end {last} is before start {first}")
    seed_day = first - _dt.timedelta(days=1)
    events = stock_events(kept_snapshots, valid_sale, last, seed, seed_day, first if seed is not None else None)
    span_start = F.greatest(F.col("day"), F.lit(first))
    span_end = F.least(F.coalesce(F.date_sub(F.col("_next_day"), 1), F.lit(last)), F.lit(last))
    spans = events.where(span_start <= span_end)
    days = spans.select(
        *PAIR, F.explode(F.sequence(span_start, span_end)).alias("stock_date"), "snapshot_date", "stock_count",
        "open_count",
    )
    columns = [*PAIR, "stock_date", "snapshot_date", "stock_count"] + (["open_count"] if with_open_count else [])
    return days.select(*columns)


def stock_on_hand(kept_snapshots: DataFrame, valid_sale: DataFrame, as_of: object) -> DataFrame:
    """Stock at the end of ``as_of`` per pair with a kept snapshot or a valid sale by then."""
    day = parse_date(as_of)
    at = daily_stock(kept_snapshots, valid_sale, day, day)
    source = (
        F.when(F.col("snapshot_date").isNull(), "none")
        .when(F.col("snapshot_date") == F.lit(day), "snapshot")
        .otherwise("rolled_forward")
    )
    return at.select(*PAIR, "snapshot_date", "stock_count", source.alias("stock_source"))


def implied_receipts(kept_snapshots: DataFrame, valid_sale: DataFrame, through: object = None) -> DataFrame:
    """Units that must have arrived between consecutive snapshots of a pair.

    implied_receipt = to_count - from_count + units sold in (from_date, to_date].
    """
    last = parse_date(through) or _dt.date(9999, 12, 31)
    events = stock_events(kept_snapshots, valid_sale, last).where(F.col("_kind") == 1)
    previous = Window.partitionBy(*PAIR).orderBy("day")
    pairs = events.select(
        *PAIR,
        F.lag("day").over(previous).alias("from_date"),
        F.col("day").alias("to_date"),
        F.lag("_snap").over(previous).alias("_from"),
        F.col("_snap").alias("_to"),
        (F.col("_sold") - F.lag("_sold").over(previous)).alias("sold"),
    ).where(F.col("from_date").isNotNull())
    return pairs.select(
        *PAIR, "from_date", "to_date", F.col("_from").cast("int").alias("from_count"),
        F.col("_to").cast("int").alias("to_count"), F.col("sold").cast("long").alias("sold"),
        (F.col("_to") - F.col("_from") + F.col("sold")).cast("long").alias("implied_receipt"),
    )


def stockout_days(kept_snapshots: DataFrame, start: object, end: object) -> DataFrame:
    """Share of kept snapshots in ``start``..``end`` that found the pair empty."""
    rows = kept_snapshots.where(F.col("remain_date").between(F.lit(parse_date(start)), F.lit(parse_date(end))))
    grouped = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("remain_count") <= 0, 1)).alias("stockout_snapshots"),
    )
    return grouped.withColumn("stockout_share", F.col("stockout_snapshots") / F.col("snapshots"))


def negative_stock_audit(valid_remain: DataFrame) -> DataFrame:
    """Valid snapshots that report fewer than zero units."""
    return valid_remain.where(F.col("remain_count") < 0)


def stale_snapshot_report(kept_snapshots: DataFrame, valid_sale: DataFrame, as_of: object,
                          max_age_days: int = 14) -> DataFrame:
    """Pairs with sales in the 28 days to ``as_of`` whose last snapshot is missing or too old."""
    day = parse_date(as_of)
    recent = valid_sale.where(F.col("sale_date").between(F.lit(day - _dt.timedelta(days=27)), F.lit(day)))
    units = recent.groupBy(*PAIR).agg(F.sum(F.col("sale_count").cast("long")).alias("units_28d"))
    selling = units.where(F.col("units_28d") > 0)
    last_snap = kept_snapshots.where(F.col("remain_date") <= F.lit(day)).groupBy(*PAIR).agg(
        F.max("remain_date").alias("last_snapshot_date")
    )
    joined = selling.join(last_snap, PAIR, "left")
    stale = joined.where(
        F.col("last_snapshot_date").isNull()
        | (F.col("last_snapshot_date") < F.lit(day - _dt.timedelta(days=int(max_age_days))))
    )
    return stale.select(
        *PAIR, "last_snapshot_date",
        F.datediff(F.lit(day), F.col("last_snapshot_date")).cast("int").alias("age_days"), "units_28d",
    )
