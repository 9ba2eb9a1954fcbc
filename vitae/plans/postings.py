"""Stored search postings that follow the flat table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.functions.text import with_lexemes
from vitae.operators.search import DOCUMENT, SKILLS
from vitae.operators.sync import KEY
from vitae.plans.follow import Follower

ADDED, REMOVED = "added", "removed"
POSTING = ["field", "lexeme", KEY]


def changed_postings(before: DataFrame, after: DataFrame) -> DataFrame:
    """``field``, ``lexeme``, ``original_id`` and ``change`` of each posting that only one of two tables holds.

    Both have one row for each live profile.  Skills are analysed only where they differ.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(KEY, F.struct("search_text", "skills").alias(name))

    both = side(before, "old").join(side(after, "new"), KEY, "full_outer")
    changed = both.filter(~F.col("old").eqNullSafe(F.col("new")))
    for name in ("old", "new"):
        skills = F.when(~F.col("old.skills").eqNullSafe(F.col("new.skills")), F.col(f"{name}.skills"))
        changed = with_lexemes(changed, skills, f"{name}_skills")

    def lexemes(name: str, field: str) -> Column:
        return F.coalesce(f"{name}.search_text" if field == DOCUMENT else f"{name}_skills", F.array().cast("array<string>"))

    def only(field: str, change: str, one: str, other: str) -> Column:
        found = F.array_except(lexemes(one, field), lexemes(other, field))
        return F.struct(F.lit(field).alias("field"), F.lit(change).alias("change"), found.alias("lexemes"))

    sets = [only(f, *how) for f in (DOCUMENT, SKILLS) for how in ((ADDED, "new", "old"), (REMOVED, "old", "new"))]
    parts = changed.select(KEY, F.explode(F.array(*sets)).alias("s")).select(KEY, "s.*")
    return parts.select("field", F.explode("lexemes").alias("lexeme"), KEY, "change")


class PostingsIndex(Follower):
    """The postings of a store's flat table, as of its last refresh."""

    name = "postings"
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*POSTING, "change"]])

    def difference(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """The changed postings, clustered by lexeme so that a lookup skips most of each file."""
        return changed_postings(old, new).repartitionByRange(*POSTING).sortWithinPartitions(*POSTING)

    def lookup(self, field: str, terms: list[str]) -> DataFrame:
        """Ids whose ``field`` holds every one of ``terms``, as ``search_profiles`` and ``search_skills`` find them."""
        if not terms:
            return self.store.spark.createDataFrame([], T.StructType([T.StructField(KEY, T.StringType())]))
        rows = self.changes.read().filter((F.col("field") == field) & F.col("lexeme").isin(terms))
        held = rows.groupBy(KEY, "lexeme").agg(F.sum(F.when(F.col("change") == ADDED, 1).otherwise(-1)).alias("n"))
        counts = held.filter("n > 0").groupBy(KEY).agg(F.count(F.lit(1)).alias("terms"))
        return counts.filter(F.col("terms") == len(set(terms))).select(KEY)

    def read(self) -> DataFrame:
        """All current postings."""
        signed = F.when(F.col("change") == ADDED, 1).otherwise(-1)
        return self.changes.read().groupBy(*POSTING).agg(F.sum(signed).alias("n")).filter("n > 0").drop("n")
