"""Running (prefix) aggregates that stay parallel under key skew.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` sends all rows of
a key to one task; one hot sensor can hold a third of the input. Here the order
column is cut into blocks of ``block_rows`` consecutive order values, and the
aggregate is computed in two levels:

1. within each (key, block): an ordinary running window, at most ``block_rows``
   rows per window partition, spread over the cluster by hashing (key, block);
2. per block: one total from a map-side partial aggregate, then a running
   aggregate over the much smaller block table, which gives each block the
   aggregate of all earlier blocks of its key;

and the two are combined with the aggregate's own merge (``+``, ``least``,
``greatest``, ``coalesce``). The big input is shuffled once, by (key, block); the
block table is joined back on the same columns, so only its small side moves.

Supported kinds: ``sum``, ``count``, ``min``, ``max`` (also on structs, which gives
arg-min and arg-max), ``last`` (the latest non-null value in order) and ``top`` (the
``n`` largest values, largest first, repeats kept).

Because every aggregate can be merged, a scan can go on where an earlier one ended:
``key_totals`` gives each key's aggregates over all rows, and ``running`` takes them as
``earlier``. A stream keeps them as its state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rivulet.operators.partitioning import spread

DEFAULT_BLOCK_ROWS = 1 << 20

#: The column that ``with_blocks`` adds.
BLOCK = "_blk"
_BEFORE_ALL = -(1 << 62)


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name``, ``kind`` and the input column.

    ``exclusive`` leaves the current row out (the value before the row); when
    unset, the ``running`` call's default applies. ``n`` is for kind ``top`` only.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool | None = None
    n: int = 3


def _window_agg(kind: str, expr: Column) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "count":
        return F.count(expr)
    if kind == "min":
        return F.min(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "last":
        return F.last(expr, ignorenulls=True)
    raise ValueError(f"unknown running aggregate kind: {kind}")


def _block_total(kind: str, expr: Column, order: str) -> Column:
    if kind == "last":
        return F.max_by(expr, F.when(expr.isNotNull(), F.col(order)))
    return _window_agg(kind, expr)


def _over_blocks(kind: str, total: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(total)
    return _window_agg(kind, total)


def _merge(agg: Agg, earlier: Column, within: Column) -> Column:
    kind = agg.kind
    if kind == "top":
        return _first_n(F.concat(earlier, within), agg.n)
    if kind in ("sum", "count"):
        return F.when(earlier.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
        )
    if kind == "min":
        return F.least(earlier, within)
    if kind == "max":
        return F.greatest(earlier, within)
    return F.coalesce(within, earlier)


def _largest(rows: DataFrame, window: WindowSpec, value: Column, n: int, name: str, exclusive: bool) -> DataFrame:
    """Add the array ``name``: the ``n`` largest values of the window up to each row, or before it.

    The largest is a running maximum, and so is each next one: of what every row leaves
    to it, the smaller of its value and the one above before the row. All of these
    windows share one partitioning and order.
    """
    upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    left, columns = value, rows.columns
    for k in range(n):
        rows = rows.select("*", F.max(left).over(upto).alias(f"_upto{k}"), F.max(left).over(before).alias(f"_before{k}"))
        above = F.col(f"_before{k}")
        left = F.when(value.isNotNull() & above.isNotNull(), F.least(value, above))
    found = [F.col(f"_before{k}" if exclusive else f"_upto{k}") for k in range(n)]
    return rows.select(*columns, F.array_compact(F.array(*found)).alias(name))


def _first_n(values: Column, n: int) -> Column:
    return F.slice(F.sort_array(values, asc=False), 1, n)


def _block_totals(
    blocked: DataFrame, keys: list[str], order: str, aggs: Sequence[Agg], earlier: DataFrame | None
) -> DataFrame:
    """Each aggregate's total per key and block; ``earlier`` totals form a block before all others."""
    part = [*keys, BLOCK]
    plain = [_block_total(a.kind, a.expr, order).alias(a.name) for a in aggs if a.kind != "top"]
    tables = [blocked.groupBy(*part).agg(*plain)] if plain else []
    for a in (a for a in aggs if a.kind == "top"):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(F.desc("_v")))
        largest = blocked.select(*part, a.expr.alias("_v")).withColumn("_rank", rank).where(F.col("_rank") <= a.n)
        tables.append(largest.groupBy(*part).agg(F.sort_array(F.collect_list("_v"), asc=False).alias(a.name)))
    totals = reduce(lambda left, right: left.join(right, part), tables)
    if earlier is None:
        return totals
    return totals.unionByName(earlier.select(*keys, *[a.name for a in aggs], F.lit(_BEFORE_ALL).alias(BLOCK)))


def key_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Agg],
    *,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Each key's aggregates over all rows of ``df`` and the ``earlier`` totals, by the names of ``aggs``."""
    blocked = df if BLOCK in df.columns else with_blocks(df, order, block_rows)

    def total(a: Agg) -> Column:
        value = F.col(a.name)
        if a.kind == "top":
            return _first_n(F.flatten(F.collect_list(value)), a.n)
        if a.kind == "last":
            return F.max_by(value, F.when(value.isNotNull(), F.col(BLOCK)))
        return _over_blocks(a.kind, value)

    totals = _block_totals(blocked, list(keys), order, aggs, earlier)
    return totals.groupBy(*keys).agg(*[total(a).alias(a.name) for a in aggs])


def with_blocks(df: DataFrame, order: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the block number of each row; chained ``running`` calls then share it.

    Keeping the column lets consecutive scans over the same key reuse the
    (key, block) partitioning of the previous one instead of shuffling again.
    The block is the exact floor of ``order / block_rows`` in 64-bit integers.
    """
    o, b = f"CAST(`{order}` AS BIGINT)", int(block_rows)
    return df.withColumn(BLOCK, F.expr(f"({o} - pmod({o}, {b})) div {b}"))


def block_width(df: DataFrame, order: str, rows: int) -> int:
    """How many order values a block must span to hold about ``rows`` rows of ``df``.

    An order column with gaps otherwise fills its blocks so thinly that the block table is
    nearly as long as the input. The span leaves out both ends, so that a few far values
    do not widen all blocks. This runs a job.
    """
    ends = F.percentile_approx(F.col(order).cast("long"), [0.05, 0.95], 1000)
    between, n = df.agg(ends, F.count(order)).first()
    if not n:
        return rows
    blocks = max(1, n * 9 // (10 * rows))
    return min(max(rows, (between[1] - between[0]) // blocks + 1), 1 << 62)


def drop_blocks(df: DataFrame) -> DataFrame:
    """Remove the block column added by ``with_blocks``."""
    return df.drop(BLOCK)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Agg],
    *,
    exclusive: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to each row.

    ``order`` must be an integral column that is unique within a key (``seq``).
    With ``exclusive`` the current row is left out (the value before the row).
    Keys must not be null; filter or coalesce them first. If ``df`` already has
    a block column from ``with_blocks`` it is used and kept. ``earlier`` has the
    ``key_totals`` of rows that came before all of ``df``.
    """
    keys = list(keys)
    keep_block = BLOCK in df.columns
    blocked = df if keep_block else with_blocks(df, order, block_rows)
    part = keys + [BLOCK]
    ordered = Window.partitionBy(*part).orderBy(order)

    def skip(a: Agg) -> bool:
        return exclusive if a.exclusive is None else a.exclusive

    def frame(a: Agg) -> WindowSpec:
        return ordered.rowsBetween(Window.unboundedPreceding, -1 if skip(a) else Window.currentRow)

    plain, tops = [a for a in aggs if a.kind != "top"], [a for a in aggs if a.kind == "top"]
    # Rows that came with a block column may lie by key and block already.
    dealt = blocked if keep_block else spread(blocked, *part)
    within = dealt.select("*", *[_window_agg(a.kind, a.expr).over(frame(a)).alias(f"_w_{a.name}") for a in plain])
    for a in tops:
        within = _largest(within, ordered, a.expr, a.n, f"_w_{a.name}", skip(a))
    totals = _block_totals(blocked, keys, order, aggs, earlier)
    by_key = Window.partitionBy(*keys)
    w_blk = by_key.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *part, *[_over_blocks(a.kind, F.col(a.name)).over(w_blk).alias(f"_e_{a.name}") for a in plain], *[a.name for a in tops]
    )
    for a in tops:
        # The first value of each block has the largest of all blocks before it.
        values = before.select(*[c for c in before.columns if c != a.name], F.posexplode_outer(a.name).alias("_at", "_v"))
        merged = _largest(values, by_key.orderBy(BLOCK, "_at"), F.col("_v"), a.n, f"_e_{a.name}", True)
        before = merged.where("coalesce(_at, 0) = 0").drop("_at", "_v")
    joined = within.join(before, on=part, how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns if c != BLOCK],
        *([F.col(BLOCK)] if keep_block else []),
        *[_merge(a, F.col(f"_e_{a.name}"), F.col(f"_w_{a.name}")).alias(a.name) for a in aggs],
    )
    return out


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str,
    *,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The value of the key's previous row in ``order`` (null for its first row).

    Unlike ``last`` this keeps a null of the previous row: the row's value is
    carried as a struct, which is never null itself.
    """
    carried = F.struct(F.col(value).alias("v"))
    out = running(df, keys, order, [Agg("_carried", "last", carried)], exclusive=True, block_rows=block_rows)
    return out.withColumn(name, F.col("_carried.v")).drop("_carried")


def global_running_max(
    df: DataFrame,
    order: str,
    value: Column,
    name: str,
    *,
    exclusive: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The largest ``value`` over all rows before each row (or up to it) in ``order``.

    This is the event-time watermark source: no key, so every block's window runs
    in parallel and only the per-block maxima (one row per block) meet in one task.
    """
    return running(df, [], order, [Agg(name, "max", value)], exclusive=exclusive, block_rows=block_rows)
