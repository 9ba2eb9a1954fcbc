"""Tables that follow a store's flat table without being built anew.

The first refresh derives everything from the table.  Each later one looks only at the parts
that changed between two table versions, and appends the difference.  Readers add up all
differences, so writes are as small as the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.plans.sync import ProfileStore
from vitae.session import checkpoint_dir
from vitae.sources.store import BatchTable

REFRESHES = T.StructType([T.StructField("base", T.LongType()), T.StructField("version", T.LongType())])


class Follower:
    """One derived table; subclasses name it and tell how it differs between two flat tables."""

    name: str
    schema: T.StructType

    def __init__(self, store: ProfileStore):
        self.store = store
        self.changes = BatchTable(store.spark, f"{store.root}/{self.name}", self.schema)
        self.refreshes = BatchTable(store.spark, f"{store.root}/{self.name}_refreshes", REFRESHES)

    def difference(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """What to append when live rows ``old`` have become ``new``."""
        raise NotImplementedError

    def version(self) -> int:
        """The table version that this one stands for; 0 before the first refresh."""
        steps = {r["base"]: r["version"] for r in self.refreshes.read().collect()}
        version = 0
        while version in steps and self.changes.holds(f"after-{version}"):
            version = steps[version]
        return version

    def refresh(self) -> DataFrame:
        """Brings the table up to date and returns what was appended.

        A retry after a failure goes on from the same table version to the same one.
        """
        flat, base = self.store.flat, self.version()
        checkpoint_dir(self.store.spark)
        if flat.latest() in (None, base):
            return self.store.spark.createDataFrame([], self.schema)
        entry = self.store.spark.createDataFrame([(base, flat.latest())], REFRESHES)
        self.refreshes.write(entry, f"after-{base}")
        version = self.refreshes.read().filter(F.col("base") == base).first()["version"]
        touched = flat.changed_buckets(base or None, version)
        old = flat.read(base, buckets=touched) if base else flat.read(version, buckets=[])
        live = ~F.col("_deleted")
        found = self.difference(old.filter(live), flat.read(version, buckets=touched).filter(live))
        self.changes.write(found, f"after-{base}")
        return self.changes.read_batch(f"after-{base}")
