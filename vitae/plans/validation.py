"""The whole data-validation script as one job with one summary row.

Source-side and flat-side counts are computed in one aggregation over the
union of both tables (each row tagged with its side); the anti-join for
missing documents is the only other pass.  Sample lists are written beside
the summary when a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.json import is_empty_object, parse_document
from vitae.operators import reports as rp
from vitae.operators.flatten import resolved_id
from vitae.operators.sync import KEY


def _pct(part, total):
    return F.round(F.try_divide(part.cast("decimal(20,0)") * 100, total.cast("decimal(20,0)")), 2).cast("decimal(5,2)")


def validation_summary(src: DataFrame, flat: DataFrame) -> DataFrame:
    """One row of every validation count over ``src`` and ``flat``."""
    doc = parse_document(F.col("profile"))
    non_empty = F.col("profile").isNotNull() & ~is_empty_object(F.col("profile"))
    source_side = src.select(
        F.lit("s").alias("side"),
        F.col("profile").isNotNull().alias("present"),
        F.when(non_empty, resolved_id(F.col("id"), doc)).alias("candidate"),
    )
    tagged = source_side.unionByName(
        flat.select(
            F.lit("f").alias("side"),
            F.lit(False).alias("present"),
            F.lit(None).cast("string").alias("candidate"),
            KEY,
            "full_name",
            "current_company",
            "current_title_from_workexp",
            "skills",
            "search_text",
            "linkedin",
        ),
        allowMissingColumns=True,
    )
    is_flat = F.col("side") == "f"
    sums = tagged.agg(
        F.count_if(F.col("present")).cast("bigint").alias("source_count"),
        F.count_if(is_flat).cast("bigint").alias("target_count"),
        F.count_if(is_flat & (F.col("full_name").isNull() | (F.col("full_name") == ""))).cast("bigint").alias(
            "missing_name_count"
        ),
        F.count_if(is_flat & F.col("current_company").isNotNull()).cast("bigint").alias("with_current_company"),
        F.count_if(is_flat & F.col("current_title_from_workexp").isNotNull()).cast("bigint").alias("with_current_title"),
        (F.count_if(is_flat) - F.count_distinct(F.when(is_flat, F.col(KEY)))).cast("bigint").alias("duplicates"),
        F.count_if(is_flat & F.col("skills").isNotNull() & (F.col("skills") != "")).cast("bigint").alias(
            "profiles_with_skills"
        ),
        F.count_if(is_flat & F.col("search_text").isNull()).cast("bigint").alias("profiles_without_search_text"),
        F.count_if(is_flat & F.col("full_name").isNotNull()).alias("_names"),
        F.count_if(is_flat & F.col("linkedin").isNotNull()).alias("_linkedin"),
    )
    missing = rp.missing_count(src, flat).select("missing_count")
    both = sums.withColumn("_k", F.lit(1)).join(F.broadcast(missing.withColumn("_k", F.lit(1))), "_k")
    total = F.col("target_count")
    return both.select(
        "source_count",
        "target_count",
        (F.col("source_count") - F.col("target_count")).alias("difference"),
        "missing_count",
        "missing_name_count",
        "with_current_company",
        "with_current_title",
        F.col("target_count").alias("total_profiles"),
        "duplicates",
        "profiles_with_skills",
        _pct(F.col("profiles_with_skills"), total).alias("percentage_with_skills"),
        "profiles_without_search_text",
        _pct(F.col("_names"), total).alias("pct_with_name"),
        _pct(F.col("_linkedin"), total).alias("pct_with_linkedin"),
    )


def write_validation_samples(src: DataFrame, flat: DataFrame, folder: str) -> None:
    """Writes the three sample lists beside the summary."""
    rp.missing_profiles(src, flat).write.mode("errorifexists").parquet(f"{folder}/missing_profiles")
    rp.missing_name_sample(flat).write.mode("errorifexists").parquet(f"{folder}/missing_name_sample")
    rp.work_experience_sample(flat).write.mode("errorifexists").parquet(f"{folder}/work_experience_sample")
