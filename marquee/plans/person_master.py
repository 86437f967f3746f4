"""The master table of people: one record per real person, and who may still be in it twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.labels import gender_label, valid_score
from marquee.operators.feed import EVENT_ORDER
from marquee.operators.identity import resolve_person_ids
from marquee.operators.joins import broadcast_if_small, materialize
from marquee.operators.profiling import department_variants, normal_names
from marquee.sources import sinks, tables
from marquee.workspace import new_folder


def person_master(feed: DataFrame, resolved: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """One row per final person id, each field at its latest usable value.

    ``resolved`` is the result of ``resolve_person_ids``. Blank texts, unknown gender codes
    and missing scores are not usable. The feed is first reduced to one row per raw id, so
    a person with very many updates is combined within each scan task; rows delivered
    twice change nothing.
    """
    dept = config.department

    def has_text(name: str) -> Column:
        return F.col(name).rlike(r"(?U)\S")

    usable = {config.name: has_text(config.name), dept: has_text(dept),
              config.original_name: has_text(config.original_name),
              config.gender: F.col(config.gender).isin(1, 2, 3),
              config.score: valid_score(F.col(config.score))}
    per_id = feed.groupBy("person_id").agg(
        *(F.max(F.when(ok, F.struct(*EVENT_ORDER, F.col(c).alias("value")))).alias(c)
          for c, ok in usable.items()),
        F.min("updated_at").alias("_first"), F.max("updated_at").alias("_last"))
    targets = resolved.select("person_id", F.col("terminal_person_id").alias("_to"))
    people = (per_id.join(broadcast_if_small(targets), "person_id", "left")
              .groupBy(F.coalesce("_to", "person_id").alias("person_id"))
              .agg(*(F.max(c).getField("value").alias(c) for c in usable),
                   F.count(F.lit(1)).alias("source_ids"), F.min("_first").alias("first_updated_at"),
                   F.max("_last").alias("last_updated_at")))
    spellings = materialize(department_variants(feed, dept).select(F.col("raw_value").alias(dept), "canonical"))
    return (people.join(broadcast_if_small(spellings), dept, "left")
            .select("person_id", config.name,
                    F.coalesce(gender_label(F.col(config.gender), config), F.lit("Unknown"))
                    .alias(config.gender_label),
                    F.coalesce("canonical", dept).alias(dept), config.original_name, config.score,
                    "source_ids", "first_updated_at", "last_updated_at"))


def write_person_master(spark: SparkSession, feed: DataFrame, redirects: DataFrame, path: str,
                        config: PeopleConfig = PEOPLE) -> DataFrame:
    """Replace the master table at ``path`` and read it back."""
    master = person_master(feed, resolve_person_ids(spark, redirects), config)
    sinks.write_parquet_counted(master, path)
    return spark.read.schema(master.schema).parquet(path)


def duplicate_people_candidates(master: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """People of one department whose names are equal but for case, spacing and how accents
    are composed: ``person_id, group_id`` (the group's smallest id), ``name, people``."""
    keys = [config.department, "_norm"]
    named = materialize(master.where(F.col(config.name).isNotNull() & F.col(config.department).isNotNull())
                        .select("person_id", config.name, config.department,
                                normal_names(F.col(config.name)).alias("_norm")))
    groups = named.groupBy(*keys).agg(F.min("person_id").alias("group_id"),
                                      F.count(F.lit(1)).alias("people")).where("people > 1")
    return named.join(groups, keys).select("person_id", "group_id", config.name, "people")


def run_person_master_job(spark: SparkSession, root: str) -> DataFrame:
    return write_person_master(spark, tables.person_updates(spark, root),
                               tables.id_redirects(spark, root), new_folder(spark, "person-master"))


def run_duplicate_people_candidates(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_people_candidates(run_person_master_job(spark, root))
