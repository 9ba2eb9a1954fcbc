"""Profiles of one person under several ids, found by the contact data that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.json import parse_document, txt
from vitae.operators.graph import connected_components
from vitae.operators.sync import KEY


def same_person_profiles(flat: DataFrame) -> DataFrame:
    """``person_id`` and ``profiles``, the number of a person's rows, for every flat row.

    Rows that share a profile URL or an e-mail address belong together, also over a chain of
    others; case and outer spaces don't matter.  The person is named by the smallest id.
    Each row is tied to its contacts, not to other rows, so a contact that very many rows
    share costs no more than one tie for each of them.
    """
    email = txt(parse_document(F.col("full_jsonb")), "$.email")
    contacts = F.array(
        F.struct(F.lit("url").alias("kind"), F.lower(F.trim("linkedin")).alias("contact")),
        F.struct(F.lit("mail").alias("kind"), F.lower(F.trim(email)).alias("contact")),
    )
    ties = flat.select(KEY, F.explode(contacts).alias("c")).filter(F.col("c.contact") != "")
    # Rows sort before contacts, so the smallest node of a person is a row.
    row, contact = F.concat(F.lit("0"), KEY), F.concat(F.lit("1"), "c.kind", F.lit(":"), "c.contact")
    roots = connected_components(ties.select(row.alias("a"), contact.alias("b")))
    found = roots.filter(F.col("node").startswith("0")).select(
        F.substr("node", F.lit(2)).alias(KEY), F.substr("root", F.lit(2)).alias("root")
    )
    persons = flat.select(KEY).join(found, KEY, "left").select(KEY, F.coalesce("root", KEY).alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("profiles"))
    return persons.join(sizes, "person_id").select(KEY, "person_id", "profiles")
