"""Running totals over all rows of a table, however large, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitae.session import work_dir


def with_running_totals(rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Adds running totals: ``totals`` maps each new column to the column that it sums.

    A row's total covers all rows before it in ``order``, itself not included.  Rows that
    are equal in ``order`` stand in any order, one after the other.

    The rows are split into ranges of about equal size, also within one frequent value,
    and written once with the number of their range.  Each range is summed; a row's total
    is that of the earlier ranges plus that of the earlier rows in its own.  Only the list
    of ranges, one row for each, passes through a single task.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "ranges")
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranges = tied.repartitionByRange(*order, "_tie").withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(folder)
    rows = spark.read.parquet(folder)

    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_range").agg(*[F.sum(size).alias(name) for name, size in totals.items()])
    before = sums.select("_range", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    within = Window.partitionBy("_range").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    for name, size in totals.items():
        rows = rows.withColumn(name, F.coalesce(F.sum(size).over(within), F.lit(0)))
    joined = rows.join(before, "_range")
    for name in totals:
        joined = joined.withColumn(name, F.col(name) + F.col(f"_{name}"))
    return joined.drop("_range", "_tie", *[f"_{n}" for n in totals])
