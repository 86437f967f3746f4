"""People whose name is one typing slip away from that of a more active person.

Comparing all names with each other would take the square of their number. Names one slip apart
have a variant in common, though: the name itself, or what is left when one character is
deleted. So names are joined by the hashes of their variants, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.identity import resolve_person_ids, resolved_person_rows
from marquee.operators.joins import materialize
from marquee.operators.profiling import normal_names
from marquee.plans.person_master import person_master
from marquee.sources import tables

#: Of longer names the first and last characters are the variants, since one slip leaves either as it is.
LONG, END = 60, 29


def _variants(name: Column) -> Column:
    n = F.length(name)
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n))))
    ends = F.array(F.xxhash64(F.lit("first"), F.left(name, F.lit(END))), F.xxhash64(F.lit("last"), F.right(name, F.lit(END))))
    # Names near the limit have both kinds, as a slip may take a name over it.
    return F.array_distinct(F.concat(F.when(n <= LONG + 1, F.concat(F.array(F.xxhash64(name)), shorter)).otherwise(F.array().cast("array<bigint>")),
                                     F.when(n >= LONG, ends).otherwise(F.array().cast("array<bigint>"))))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one inserted, deleted or replaced character, or two neighbours swapped, turns ``a`` into ``b``."""
    distance = F.levenshtein(a, b, 2)
    n = F.length(a)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, n)) == b)
    return (distance == 1) | ((distance == 2) & (n == F.length(b)) & swapped)


def people_with_misspelt_names(people: DataFrame) -> DataFrame:
    """``person_id, name, likely_person_id, likely_name`` of people with a more active near-namesake.

    ``people`` has ``person_id, name, known_for_department`` and ``activity``. Only people of one
    department are compared, by normalised names. Of several more active ones the most active is
    likely meant, then the one with the smallest id.
    """
    keys = ["known_for_department", "_norm"]
    named = materialize(people.where("name is not null and known_for_department is not null")
                        .select("person_id", "name", "known_for_department", "activity", normal_names(F.col("name")).alias("_norm")))
    # One row per name: of its people only the most active can be the one meant.
    names = named.groupBy(*keys).agg(F.max(F.struct("activity", (-F.col("person_id")).alias("_order"), "person_id", "name")).alias("best"))
    variants = materialize(names.withColumn("_variant", F.explode(_variants(F.col("_norm")))))
    other = variants.select("known_for_department", "_variant", F.col("_norm").alias("_other"), F.col("best").alias("_meant"))
    near = (variants.drop("best").join(other, ["known_for_department", "_variant"]).where("_norm != _other")
            .select(*keys, "_other", "_meant").distinct().where(one_slip_apart(F.col("_norm"), F.col("_other")))
            .groupBy(*keys).agg(F.max("_meant").alias("_meant")))
    return (named.join(near, keys).where(F.col("_meant.activity") > F.col("activity"))
            .select("person_id", "name", F.col("_meant.person_id").alias("likely_person_id"), F.col("_meant.name").alias("likely_name")))


def run_people_with_misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    feed = tables.person_updates(spark, root)
    resolved = materialize(resolve_person_ids(spark, tables.id_redirects(spark, root)))
    activity = resolved_person_rows(feed, resolved).select("person_id", F.col("rows").alias("activity"))
    return people_with_misspelt_names(person_master(feed, resolved).join(activity, "person_id"))
