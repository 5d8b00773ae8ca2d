"""Bursts: periods in which a sender wrote far more often than usual.

A sender's gaps between messages are either normal or part of a burst, which
has twice the usual rate. Entering a burst costs as much as the logarithm of
the number of gaps, so a single short gap makes none. Of all ways to label the
gaps, the cheapest counts.

What the cheapest labels cost depends on the gaps before only through one
number: how much better off the sender is inside a burst than outside. A month
of gaps moves that number by a shift between two bounds. So the months of a
busy sender are read by different tasks, and a short pass over the months joins
them. Times are whole seconds, which bounds the gaps of a month.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.dates import epoch_seconds
from mailyard.functions.text import strip
from mailyard.session import materialize, run_dir

_EFFECT = ["sender", "month", "shift", "low", "high"]


def _held(advantage: float, entry: float) -> float:
    """The advantage of being inside a burst before a gap, given that both states can be entered."""
    return min(0.0, max(-entry, advantage))


def _month_effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shift, low, high`` of each month: an advantage ``d`` becomes ``min(high, max(low, d + shift))``."""
    month, effect = None, None
    for batch in batches:
        done = []
        for sender, number, gain, entry in zip(*(batch.column(c).to_pylist() for c in ("sender", "month", "gain", "entry")), strict=True):
            if month != (sender, number):
                done += [(*month, *effect)] if month else []
                month, effect = (sender, number), (0.0, -math.inf, math.inf)
            shift, low, high = effect
            effect = shift + gain, _held(low, entry) + gain, _held(high, entry) + gain
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), _EFFECT)
    if month:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*month, *effect)], _EFFECT)


def _months_joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The advantage ``before`` each month of a sender."""
    current, advantage = None, -math.inf
    for batch in batches:
        before = []
        for sender, shift, low, high in zip(*(batch.column(c).to_pylist() for c in ("sender", "shift", "low", "high")), strict=True):
            if sender != current:
                current, advantage = sender, -math.inf
            before.append(advantage)
            advantage = min(high, max(low, advantage + shift))
        yield pa.RecordBatch.from_arrays([batch.column("sender"), batch.column("month"), pa.array(before, pa.float64())], ["sender", "month", "before"])


def _advantages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each month with the ``advantage`` after each gap, in place of that ``before`` the month."""
    month, advantage = None, 0.0
    for batch in batches:
        after = []
        columns = (batch.column(c).to_pylist() for c in ("sender", "month", "gain", "entry", "before"))
        for sender, number, gain, entry, before in zip(*columns, strict=True):
            if month != (sender, number):
                month, advantage = (sender, number), before
            advantage = _held(advantage, entry) + gain
            after.append(advantage)
        yield batch.drop_columns("before").append_column("advantage", pa.array(after, pa.float64()))


def _in_order(rows: DataFrame, keys: list[str], order: str, step: Callable, schema: str) -> DataFrame:
    """Run ``step`` over the rows of each task, sorted; rows that agree in ``keys`` are together."""
    return rows.repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(step, schema)


def sender_bursts(messages: DataFrame) -> DataFrame:
    """``sender, start_date, end_date, messages, strength`` of every burst.

    ``messages`` has one row per message. Those without sender or date don't
    count; senders with a single time have no burst.
    """
    times = (
        messages.select(strip(F.col("sender")).alias("sender"), "date")
        .where("sender != '' and date is not null")
        .groupBy("sender", "date")
        .agg(F.count("*").alias("n"))
        .select("sender", epoch_seconds(F.col("date")).alias("at"), "date", "n", F.date_format("date", "yyyyMM").cast("long").alias("month"))
    )
    by_sender = Window.partitionBy("sender")  # over months, not messages
    earlier = by_sender.orderBy("month")
    last = F.max(F.struct("at", "date", "n"))
    months = (
        times.groupBy("sender", "month")
        .agg(F.count("*").alias("size"), F.min("at").alias("first"), last.alias("last"))
        .withColumn("gaps", F.sum("size").over(by_sender) - 1)
        .withColumn("seconds", F.max("last.at").over(by_sender) - F.min("first").over(by_sender))
        .select("sender", "month", "gaps", "seconds", F.lag("last").over(earlier).alias("last_month"))
        .where("gaps > 0")
    )
    within = Window.partitionBy("sender", "month").orderBy("at")
    gain = F.lit(math.log(2)) - F.col("gaps") / F.col("seconds") * (F.col("at") - F.col("previous.at"))
    gaps = (
        times.join(months, ["sender", "month"])
        .withColumn("previous", F.coalesce(F.lag(F.struct("at", "date", "n")).over(within), "last_month"))
        .where("previous is not null")
        .select("sender", "month", "at", "n", "date", F.col("previous.date").alias("since"), F.col("previous.n").alias("since_n"), gain.alias("gain"), F.log("gaps").alias("entry"))
    )
    folder = run_dir(messages.sparkSession, "sender_bursts")
    gaps = materialize(gaps, f"{folder}/gaps")
    keys = "sender string, month long"
    month = ["sender", "month"]
    effects = _in_order(gaps.select(*month, "at", "gain", "entry"), month, "at", _month_effects, f"{keys}, shift double, low double, high double")
    before = _in_order(effects, ["sender"], "month", _months_joined, f"{keys}, before double")
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in gaps.schema)
    labelled = _in_order(gaps.join(before, month).select(*gaps.columns, "before"), month, "at", _advantages, f"{schema}advantage double")
    decided = F.when(F.col("advantage") > 0, True).when(F.col("advantage") < -F.col("entry"), False)
    return _runs(materialize(labelled.withColumn("burst", decided), f"{folder}/labelled"))


def _runs(gaps: DataFrame) -> DataFrame:
    """Join neighbouring burst gaps. Where ``burst`` is NULL, a gap is what the next decided one is, at the end normal."""

    def carried(value: Column, summary: Column, over: Window, name: str) -> DataFrame:
        """``value`` over the rows of each month, completed by ``summary`` over the other months."""
        months = gaps.groupBy("sender", "month").agg(summary.alias("whole"))
        return months.select("sender", "month", value.over(over).alias(name))

    later = Window.partitionBy("sender").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    next_decided = carried(F.first("whole", ignorenulls=True), F.min_by("burst", F.when(F.col("burst").isNotNull(), F.col("at"))), later, "next")
    following = Window.partitionBy("sender", "month").orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    decided = F.coalesce(F.first("burst", ignorenulls=True).over(following), F.col("next"), F.lit(False))
    gaps = gaps.join(next_decided, ["sender", "month"]).withColumn("burst", decided)
    earlier = Window.partitionBy("sender").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    normal_before = carried(F.sum("whole"), F.count_if(~F.col("burst")), earlier, "normal")
    so_far = Window.partitionBy("sender", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    run = F.coalesce("normal", F.lit(0)) + F.count_if(~F.col("burst")).over(so_far)
    return (
        gaps.join(normal_before, ["sender", "month"])
        .withColumn("run", run)
        .where("burst")
        .groupBy("sender", "run")
        .agg(
            F.min("since").alias("start_date"),
            F.max("date").alias("end_date"),
            (F.sum("n") + F.min_by("since_n", "at")).alias("messages"),
            F.sum("gain").alias("strength"),
        )
        .drop("run")
    )
