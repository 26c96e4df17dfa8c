"""Stateful stream processors for the keyed running operators.

Analytic windows are not allowed on streams, so the stream form of a running
operator keeps its accumulator in keyed state (``transformWithStateInPandas``
on the RocksDB state store). One processor, ``KeyedFold``, serves them all: per
key and micro-batch it sorts the key's rows by ``seq`` across all Arrow chunks,
hands them with the stored accumulator to a vectorized fold, emits the fold's
rows and stores the new accumulator. Results equal the table form as long as
each key's ``seq`` rises from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Fold = Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple | None]]


class KeyedFold(StatefulProcessor):
    """A keyed fold over rows in ``order``, with its accumulator in value state."""

    def __init__(self, fold: Fold, state_schema: StructType, order: str = "seq"):
        self.fold = fold
        self.state_schema = state_schema
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", self.state_schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable").reset_index(drop=True)
        acc = tuple(self.acc.get()) if self.acc.exists() else None
        out, acc = self.fold(key, batch, acc)
        if acc is None:
            self.acc.clear()
        else:
            self.acc.update(acc)
        yield out

    def close(self) -> None:
        pass


def fold_stream(stream: DataFrame, key: str, fold: Fold, state_schema: StructType, output: StructType) -> DataFrame:
    """Run ``fold`` per key of ``stream`` with keyed state; append-mode output."""
    return stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=KeyedFold(fold, state_schema),
        outputStructType=output,
        outputMode="Append",
        timeMode="None",
    )


def _long(values) -> np.ndarray:
    return np.asarray(values, dtype="int64")


def total_fold(key, batch, acc):
    """Running 64-bit total of ``vc``."""
    start = acc[0] if acc else 0
    totals = _long(batch["vc"]).cumsum() + start
    return pd.DataFrame({"seq": _long(batch["seq"]), "id": key[0], "vc_total": totals}), (int(totals[-1]),)


def count_fold(key, batch, acc):
    """Running row count."""
    start = acc[0] if acc else 0
    counts = np.arange(start + 1, start + len(batch) + 1, dtype="int64")
    return pd.DataFrame({"seq": _long(batch["seq"]), "channel": key[0], "row_count": counts}), (int(counts[-1]),)


def jump_fold(key, batch, acc, limit: int = 10):
    """Rows whose level differs from the key's previous level by more than ``limit`` (0 at first)."""
    vc = _long(batch["vc"])
    prev = np.concatenate([[acc[0] if acc else 0], vc[:-1]])
    hit = np.abs(vc - prev) > limit
    out = pd.DataFrame({"seq": _long(batch["seq"])[hit], "id": key[0], "vc": vc[hit].astype("int32"), "prev_vc": prev[hit].astype("int32")})
    return out, (int(vc[-1]),)


def ttl_fold(key, batch, acc, ttl_us: int = 5_000_000, store_above: int = 10):
    """Emit the stored value if fresh (refreshing it), then store the level if above ``store_above``."""
    value, touch = (acc[0], acc[1]) if acc else (None, None)
    previous = []
    for vc, clock in zip(batch["vc"], batch["clock_us"]):
        if value is not None and clock - touch < ttl_us:
            previous.append(value)
            touch = clock
        else:
            previous.append(None)
            value = touch = None
        if vc is not None and not pd.isna(vc) and vc > store_above:
            value, touch = int(vc), int(clock)
    out = pd.DataFrame(
        {"seq": _long(batch["seq"]), "id": key[0], "vc": pd.array(batch["vc"], dtype="Int32"), "previous": pd.array(previous, dtype="Int32")}
    )
    return out, (None if value is None else (value, int(touch)))


def rolling_sum_fold(key, batch, acc):
    """Running sum; ts keeps the key's first row's value (state: first ts known, first ts, sum)."""
    known, first_ts, start = acc if acc else (0, None, 0)
    if not known:
        first_ts, known = batch["ts"].iloc[0], 1
        first_ts = None if pd.isna(first_ts) else int(first_ts)
    sums = _long(batch["vc"]).cumsum() + start
    out = pd.DataFrame({"seq": _long(batch["seq"]), "id": key[0], "ts": pd.array([first_ts] * len(batch), dtype="Int64"), "vc_sum": sums})
    return out, (known, first_ts, int(sums[-1]))


def min_max_fold(key, batch, acc):
    """Running minimum and maximum; ts keeps the key's first row's value."""
    known, first_ts, lo, hi = acc if acc else (0, None, None, None)
    if not known:
        first_ts, known = batch["ts"].iloc[0], 1
        first_ts = None if pd.isna(first_ts) else int(first_ts)
    vc = _long(batch["vc"])
    mins = np.minimum.accumulate(vc if lo is None else np.concatenate([[lo], vc]))[-len(vc):]
    maxs = np.maximum.accumulate(vc if hi is None else np.concatenate([[hi], vc]))[-len(vc):]
    out = pd.DataFrame(
        {"seq": _long(batch["seq"]), "id": key[0], "ts": pd.array([first_ts] * len(batch), dtype="Int64"),
         "vc_min": mins.astype("int32"), "vc_max": maxs.astype("int32")}
    )
    return out, (known, first_ts, int(mins[-1]), int(maxs[-1]))


def reduce_fold(key, batch, acc):
    """Running reduce: this row's ts and the level summed so far."""
    start = acc[0] if acc else 0
    sums = _long(batch["vc"]).cumsum() + start
    out = pd.DataFrame({"seq": _long(batch["seq"]), "id": key[0], "ts": pd.array(batch["ts"], dtype="Int64"), "vc_sum": sums})
    return out, (int(sums[-1]),)


def average_fold(key, batch, acc):
    """Running mean of an exact 64-bit sum over a count."""
    total, count = acc if acc else (0, 0)
    sums = _long(batch["vc"]).cumsum() + total
    counts = np.arange(count + 1, count + len(batch) + 1, dtype="int64")
    out = pd.DataFrame({"seq": _long(batch["seq"]), "id": key[0], "vc_avg": sums / counts})
    return out, (int(sums[-1]), int(counts[-1]))


def top_values_fold(key, batch, acc, n: int = 3):
    """After each row, the key's ``n`` largest levels so far, largest first."""
    top = list(acc[0]) if acc else []
    rows = []
    for v in _long(batch["vc"]):
        top = sorted(top + [int(v)], reverse=True)[:n]
        rows.append(list(top))
    return pd.DataFrame({"seq": _long(batch["seq"]), "id": key[0], f"top{n}": rows}), (top,)


def changelog_fold(key, batch, acc):
    """The running sum as '+I' / '-U' / '+U' rows; an unchanged sum emits nothing."""
    old = acc[0] if acc else None
    seqs, ops, sums = [], [], []
    for seq, v in zip(_long(batch["seq"]), _long(batch["vc"])):
        if old is None:
            old = int(v)
            seqs.append(int(seq)), ops.append("+I"), sums.append(old)
        elif v != 0:
            seqs += [int(seq), int(seq)]
            ops += ["-U", "+U"]
            sums += [old, old + int(v)]
            old += int(v)
    out = pd.DataFrame({"seq": pd.array(seqs, dtype="int64"), "op": ops, "id": key[0], "vc_sum": pd.array(sums, dtype="int64")})
    return out, (old,)


TOTAL_STATE = StructType([StructField("total", LongType())])
COUNT_STATE = StructType([StructField("count", LongType())])
LAST_STATE = StructType([StructField("last", LongType())])
TTL_STATE = StructType([StructField("value", LongType()), StructField("touched_us", LongType())])

FIRST_SUM_STATE = StructType(
    [StructField("known", LongType()), StructField("first_ts", LongType()), StructField("total", LongType())]
)
FIRST_MIN_MAX_STATE = StructType(
    [StructField("known", LongType()), StructField("first_ts", LongType()), StructField("lo", LongType()), StructField("hi", LongType())]
)
SUM_COUNT_STATE = StructType([StructField("total", LongType()), StructField("count", LongType())])
TOP_STATE = StructType([StructField("top", ArrayType(LongType()))])


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


ROLLING_SUM_SCHEMA = _schema(("seq", LongType()), ("id", StringType()), ("ts", LongType()), ("vc_sum", LongType()))
MIN_MAX_SCHEMA = _schema(
    ("seq", LongType()), ("id", StringType()), ("ts", LongType()), ("vc_min", IntegerType()), ("vc_max", IntegerType())
)
AVERAGE_SCHEMA = _schema(("seq", LongType()), ("id", StringType()), ("vc_avg", DoubleType()))
TOP_SCHEMA = _schema(("seq", LongType()), ("id", StringType()), ("top3", ArrayType(IntegerType())))
CHANGELOG_SCHEMA = _schema(("seq", LongType()), ("op", StringType()), ("id", StringType()), ("vc_sum", LongType()))

RUNNING_TOTAL_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("id", StringType()), StructField("vc_total", LongType())]
)
ROW_COUNT_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("channel", IntegerType()), StructField("row_count", LongType())]
)
JUMP_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("vc", IntegerType()),
        StructField("prev_vc", IntegerType()),
    ]
)
TTL_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("vc", IntegerType()),
        StructField("previous", IntegerType()),
    ]
)


def _keyed(readings: DataFrame, key: str) -> DataFrame:
    return readings.where(F.col(key).isNotNull() & F.col("vc").isNotNull())


def running_total_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the running total: one row per reading with its key's total so far."""
    return fold_stream(_keyed(readings, key).select("seq", key, "vc"), key, total_fold, TOTAL_STATE, RUNNING_TOTAL_SCHEMA)


def row_counter_stream(readings: DataFrame, shard: str = "channel") -> DataFrame:
    """Stream form of the per-channel row counter; counts continue after a restart."""
    return fold_stream(readings.select("seq", shard), shard, count_fold, COUNT_STATE, ROW_COUNT_SCHEMA)


def jump_alerts_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the level-jump alerts."""
    return fold_stream(_keyed(readings, key).select("seq", key, "vc"), key, jump_fold, LAST_STATE, JUMP_SCHEMA)


def last_value_with_ttl_stream(readings: DataFrame, key: str = "id", clock: str = "arrived") -> DataFrame:
    """Stream form of the stored high level that expires 5 s after its last read or write.

    Expiry is decided on the rows' own clock, so replays give the same answer;
    an expired value is cleared from state when its key is next seen.
    """
    src = readings.where(F.col(key).isNotNull()).select("seq", key, "vc", F.unix_micros(F.col(clock)).alias("clock_us"))
    return fold_stream(src, key, ttl_fold, TTL_STATE, TTL_SCHEMA)


def _keyed_stream(readings: DataFrame, key: str, fold: Fold, state: StructType, output: StructType, cols=("seq", "vc")):
    return fold_stream(_keyed(readings, key).select(*cols[:1], key, *cols[1:]), key, fold, state, output)


def rolling_sum_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the rolling sum (first ts kept)."""
    return _keyed_stream(readings, key, rolling_sum_fold, FIRST_SUM_STATE, ROLLING_SUM_SCHEMA, ("seq", "ts", "vc"))


def rolling_min_max_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the rolling minimum and maximum (first ts kept)."""
    return _keyed_stream(readings, key, min_max_fold, FIRST_MIN_MAX_STATE, MIN_MAX_SCHEMA, ("seq", "ts", "vc"))


def rolling_reduce_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the rolling reduce (latest ts, running sum)."""
    return _keyed_stream(readings, key, reduce_fold, TOTAL_STATE, ROLLING_SUM_SCHEMA, ("seq", "ts", "vc"))


def running_average_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the running average."""
    return _keyed_stream(readings, key, average_fold, SUM_COUNT_STATE, AVERAGE_SCHEMA)


def running_top_values_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the running top three levels; state holds at most three values."""
    return _keyed_stream(readings, key, top_values_fold, TOP_STATE, TOP_SCHEMA)


def aggregate_changelog_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the running-sum changelog; retractions carry the previous sum."""
    return _keyed_stream(readings, key, changelog_fold, TOTAL_STATE, CHANGELOG_SCHEMA)


HISTOGRAM_SCHEMA = _schema(
    ("seq", LongType()), ("id", StringType()), ("vc", IntegerType()), ("vc_count", LongType()), ("distinct_values", LongType())
)


class HistogramProcessor(StatefulProcessor):
    """Per key: how often each level was seen (map state) and how many distinct levels."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState(
            "counts", StructType([StructField("vc", IntegerType())]), StructType([StructField("n", LongType())])
        )
        self.distinct = handle.getValueState("distinct", StructType([StructField("d", LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable").reset_index(drop=True)
        distinct = int(self.distinct.get()[0]) if self.distinct.exists() else 0
        seen: dict[int, int] = {}
        counts, totals = [], []
        for v in batch["vc"]:
            v = int(v)
            if v in seen:
                c = seen[v] + 1
            elif self.counts.containsKey((v,)):
                c = int(self.counts.getValue((v,))[0]) + 1
            else:
                c = 1
            distinct += c == 1
            seen[v] = c
            counts.append(c)
            totals.append(distinct)
        for v, c in seen.items():
            self.counts.updateValue((v,), (c,))
        self.distinct.update((distinct,))
        yield pd.DataFrame(
            {"seq": _long(batch["seq"]), "id": key[0], "vc": _long(batch["vc"]).astype("int32"),
             "vc_count": _long(counts), "distinct_values": _long(totals)}
        )

    def close(self) -> None:
        pass


def running_histogram_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Stream form of the running histogram; the full histogram lives in map state."""
    return _keyed(readings, key).select("seq", key, "vc").groupBy(key).transformWithStateInPandas(
        statefulProcessor=HistogramProcessor(),
        outputStructType=HISTOGRAM_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )
