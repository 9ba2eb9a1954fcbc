"""Counts behind the coverage and top-value reports, kept current from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.operators.reports import COUNTED_COLUMNS, report_values
from vitae.plans.follow import Follower


class ReportCounts(Follower):
    """How many flat rows each report counts for each value.

    A changed row is taken out with its old values and added with its new ones.  Nothing is
    joined: rows that stayed the same cancel out before the shuffle.
    """

    name = "report_counts"
    schema = T.StructType(
        [T.StructField("report", T.StringType()), T.StructField("value", T.StringType()), T.StructField("n", T.LongType())]
    )

    def difference(self, old: DataFrame, new: DataFrame) -> DataFrame:
        added = report_values(new).withColumn("n", F.lit(1))
        removed = report_values(old).withColumn("n", F.lit(-1))
        return added.unionByName(removed).groupBy("report", "value").agg(F.sum("n").alias("n")).filter("n != 0")

    def read(self) -> DataFrame:
        """``report``, ``value`` and ``n`` of every value that occurs, and of the fixed ones in any case."""
        fixed = self.store.spark.createDataFrame([(*c, 0) for c in COUNTED_COLUMNS], self.schema)
        sums = self.changes.read().unionByName(fixed).groupBy("report", "value").agg(F.sum("n").alias("n"))
        return sums.filter((F.col("n") != 0) | F.col("report").isin([r for r, _ in COUNTED_COLUMNS]))


def compared_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``count_before`` and ``count_after`` of each report's values, 0 where one doesn't occur."""
    joined = before.withColumnRenamed("n", "b").join(after.withColumnRenamed("n", "a"), ["report", "value"], "full_outer")
    return joined.select(
        "report", "value", F.coalesce("b", F.lit(0)).alias("count_before"), F.coalesce("a", F.lit(0)).alias("count_after")
    )
