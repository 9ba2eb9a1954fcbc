"""Per-key building blocks that stay balanced when one key holds many rows.

One profile may own a large share of all changes.  A plain join or window on
the profile key would send all of its rows to one task, so these helpers
split the work:

* ``after_state`` follows each key's rows from its stored state.  Rows are joined
  and windowed per (key, order range), so neither ever holds more than
  ``range_width`` rows of a key; one summary row per range carries the state and
  the last value of the range before it.
* ``positions_in_group`` numbers rows within a group by an order key after a
  global range partitioning, adding per-partition offsets, so a group with
  most of the rows is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 1 << 20


def after_state(
    rows: DataFrame, state: DataFrame, key: str, order: str, value: str, out: str, range_width: int = RANGE_WIDTH
) -> DataFrame:
    """The rows beyond their key's stored ``_position``, with the state's columns
    and ``out``: ``value`` of the key's previous such row.

    ``state`` has at most one row per key.  ``order`` must be a unique, non-NULL
    integer per key and ``value`` never NULL.  The first row of a key gets NULL.
    """
    def beyond(position):
        return F.col("_position").isNull() | (F.col(position) > F.col("_position"))

    ranged = rows.withColumn("_range", F.floor(F.col(order) / F.lit(range_width)))
    ranges = ranged.groupBy(key, "_range").agg(F.max_by(value, order).alias("_last"), F.max(order).alias("_end"))
    by_range = Window.partitionBy(key).orderBy("_range")
    last = F.when(beyond("_end"), F.col("_last"))
    carried = ranges.join(state, key, "left").withColumn("_carry", F.lag(last).over(by_range)).drop("_last", "_end")
    in_range = Window.partitionBy(key, "_range").orderBy(order)
    joined = ranged.join(carried, [key, "_range"]).filter(beyond(order))
    return joined.withColumn(out, F.coalesce(F.lag(value).over(in_range), "_carry")).drop("_range", "_carry")


def positions_in_group(rows: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group by ``order``.

    ``(group, order)`` must be unique.  Rows are range-partitioned and sorted
    globally; each partition counts its rows per group, and a small window
    over those counts gives every partition's starting offset, so no group
    ever sits in one task whole.
    """
    spread = rows.repartitionByRange(group, order).sortWithinPartitions(group, order)
    spread = spread.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    spread = spread.checkpoint(eager=True)
    counts = spread.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_start"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = spread.join(offsets.select("_part", group, "_offset", "_start"), ["_part", group])
    position = F.col("_offset") + (F.col("_mono") - F.col("_start")) + 1
    return joined.withColumn(out, position.cast("int")).drop("_part", "_mono", "_offset", "_start")
