"""Change files beside the buckets of a table, merged when it is read.  All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitae.session import work_dir
from vitae.sources.store import BucketedTable

SCHEMA = "k string, v long"


def table(spark, **limits):
    made = BucketedTable(spark, work_dir(spark, "table"), spark.createDataFrame([], SCHEMA).schema, "k", 4, **limits)
    made.write(rows(spark, {f"k{i}": 0 for i in range(40)}))
    return made


def rows(spark, values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def change(spark, made, values):
    new = rows(spark, values)
    counts = dict(new.groupBy(made.bucket_of(F.col("k"))).count().collect())
    return made.write_changes(new, counts)


def written(spark, made, version):
    """The number of rows in the files of one version."""
    return spark.read.parquet(f"{made.root}/{made._name(version)}").count()


@pytest.mark.parametrize("limits", [{}, {"change_files": 2}, {"change_rows": 3}, {"change_rows": 0}])
def test_each_version_reads_as_the_rows_written_until_then(spark, limits):
    made = table(spark, **limits)
    want = {1: {f"k{i}": 0 for i in range(40)}}
    steps = [{"k1": 1, "k2": 1}, {"k1": 2, "new": 2}, {"k3": 3}, {"k1": 4, "new": 4}, {"k1": 5}, {}]
    for values in steps:
        version = change(spark, made, values)
        want[version] = want[version - 1] | values
    for version, expected in want.items():
        got = made.read(version).collect()
        assert len(got) == len(expected) and dict(got) == expected


def test_small_changes_write_only_their_own_rows_until_a_bucket_has_many(spark):
    made = table(spark, change_files=2)
    sizes = [written(spark, made, change(spark, made, {"k1": i})) for i in range(1, 7)]
    bucket = made.read().filter(made.bucket_of(F.col("k")) == made.bucket_of(F.lit("k1"))).count()
    assert sizes == [1, 1, bucket, 1, 1, bucket]


def test_whole_buckets_replace_their_change_files(spark):
    made = table(spark)
    change(spark, made, {"k1": 1})
    bucket = made.read().filter("k = 'k1'").select(made.bucket_of(F.col("k"))).first()[0]
    made.write(rows(spark, {"k1": 7}), buckets=[bucket])
    inside = made.bucket_of(F.col("k")) == bucket
    assert [tuple(r) for r in made.read().filter(inside).collect()] == [("k1", 7)]
    assert made.read().filter(~inside).count() == made.read(1).filter(~inside).count()
