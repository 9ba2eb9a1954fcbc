"""Comparing a flat table with what its source would give today."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.functions.json import parse_document
from vitae.operators.sync import KEY
from vitae.schema import PROFILE_COLUMNS

MISSING, ORPHAN, STALE = "missing", "orphan", "stale"


def _number(text: str) -> tuple:
    """A number that equals others by value, and never a boolean."""
    return "number", Decimal(text)


def _value(text: str):
    return json.loads(text, parse_int=_number, parse_float=_number)


@F.pandas_udf(T.BooleanType())
def _same_value(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([a is None or b is None or _value(a) == _value(b) for a, b in zip(left, right)], dtype=bool)


def find_drifted_profiles(fresh: DataFrame, table: DataFrame) -> DataFrame:
    """Ids whose rows differ between a fresh flattening and the stored flat table.

    ``missing`` rows are only in ``fresh``, ``orphan`` rows only in ``table``; for
    ``stale`` rows ``changed_columns`` names what differs.  Times of writing aren't compared.
    Documents are compared as JSON values.  Most are settled by their rendered
    text, which has sorted keys; the rest, whose numbers may be written
    differently, are compared value by value.
    """
    compared = [c for c in PROFILE_COLUMNS if c != KEY]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(KEY), F.struct(*compared).alias(name))

    both = side(fresh, "f").join(side(table, "t"), KEY, "full_outer")
    differs = ~F.col("f.full_jsonb").eqNullSafe(F.col("t.full_jsonb"))

    def rendered(name: str) -> Column:
        text = F.col(f"{name}.full_jsonb")
        return F.when(differs, F.coalesce(F.to_json(parse_document(text)), text))

    texts = both.withColumn("_f", rendered("f")).withColumn("_t", rendered("t"))
    open_pair = F.col("_f") != F.col("_t")
    same = _same_value(F.when(open_pair, F.col("_f")), F.when(open_pair, F.col("_t")))
    judged = texts.withColumn("_same_document", same)
    changed = F.array_compact(
        F.array(
            *[
                F.when(
                    ~F.col("_same_document") if c == "full_jsonb" else ~F.col(f"f.{c}").eqNullSafe(F.col(f"t.{c}")), c
                )
                for c in compared
            ]
        )
    )
    status = F.when(F.col("t").isNull(), MISSING).when(F.col("f").isNull(), ORPHAN).otherwise(STALE)
    rows = judged.select(KEY, status.alias("status"), changed.alias("changed_columns"))
    return rows.filter((F.col("status") != STALE) | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(F.col("status") == STALE, F.col("changed_columns"))
    )
