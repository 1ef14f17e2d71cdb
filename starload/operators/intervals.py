"""How long things are in use when periods of use may overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.temporal import day_bounds

MICROS_PER_DAY = 86_400_000_000


def _micros(moment: dt.datetime) -> int:
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def daily_use(periods: DataFrame, key: str, begin: Column, finish: Column, start: dt.date, end: dt.date) -> DataFrame:
    """Microseconds of each UTC day in ``[start, end]`` in which a ``key`` is used, and used more than once.

    ``periods`` run from ``begin`` to ``finish``, or without end where ``finish``
    is NULL; those that end before they begin, or lack a beginning, count for nothing. Returns ``key``, ``day``,
    ``used`` and ``contested`` for each day with any use.

    A period becomes two steps, up and down, however long it is. Steps are summed per
    moment before they are shuffled, and running sums start anew each day from what the
    earlier days add up to, so the steps of one busy key are spread over its days.
    """
    low, high = _micros(day_bounds(start)[0]), _micros(day_bounds(end)[1])
    spans = periods.where(begin.isNotNull()).select(
        F.col(key), F.greatest(F.unix_micros(begin), F.lit(low)).alias("from"), F.coalesce(F.unix_micros(finish), F.lit(high)).alias("to")
    ).where((F.col("from") < F.col("to")) & (F.col("from") < high))
    steps = spans.select(key, F.inline(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("step")), F.struct(F.col("to").alias("at"), F.lit(-1).alias("step")))))
    steps = steps.where(F.col("at") < high).groupBy(key, "at").agg(F.sum("step").alias("step"))
    steps = steps.withColumn("day", F.expr(f"at div {MICROS_PER_DAY}"))

    # Each day opens with the periods that earlier days left running, days without a step included.
    net = steps.groupBy(key, "day").agg(F.sum("step").alias("net"))
    by_day = Window.partitionBy(key).orderBy("day")
    after = net.select(key, "day", F.sum("net").over(by_day).alias("step"), F.lead("day", 1, high // MICROS_PER_DAY).over(by_day).alias("next"))
    carried = after.where("step > 0").select(key, "step", F.explode(F.sequence(F.col("day") + 1, F.col("next"))).alias("day"))
    opening = carried.where(F.col("day") < high // MICROS_PER_DAY).select(key, (F.col("day") * MICROS_PER_DAY).alias("at"), "step", "day")

    moments = Window.partitionBy(key, "day").orderBy("at")
    level = F.sum("step").over(moments)  # steps of the same moment share one sum
    length = F.lead("at").over(moments)
    parts = steps.unionByName(opening).select(key, "day", level.alias("level"), (F.coalesce(length, (F.col("day") + 1) * MICROS_PER_DAY) - F.col("at")).alias("length"))
    used, contested = (F.sum(F.when(F.col("level") >= n, F.col("length")).otherwise(0)) for n in (1, 2))
    days = parts.groupBy(key, "day").agg(used.alias("used"), contested.alias("contested")).where("used > 0")
    return days.withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
