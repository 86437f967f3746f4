"""Learned answers: gender from names, and next-day popularity.

Both models are trained and applied with Spark aggregates and joins: training counts
are keyed aggregates (partial counts per task), and scoring is a join of per-person
features with the model table, broadcast only when its size has been checked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators.feed import daily_means
from marquee.operators.joins import broadcast_if_small, materialize
from marquee.operators.profiling import normal_names
from marquee.sources import tables

# Lengths of first-name endings used as fallback features for unseen first names.
SUFFIX_LENGTHS = (1, 2, 3, 4)


def known_labels(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Most frequent label among a person's rows with a listed code (ties: smallest)."""
    codes = list(config.gender_labels)
    label = F.col(config.gender_label)
    counts = (df.where(F.col(config.gender).isin(codes))
              .withColumn(config.gender_label,
                          F.element_at(F.create_map(*[x for k, v in config.gender_labels.items()
                                                      for x in (F.lit(k), F.lit(v))]),
                                       F.col(config.gender)))
              .groupBy("person_id", config.gender_label).agg(F.count(F.lit(1)).alias("_c")))
    return counts.groupBy("person_id").agg(
        F.min_by(label, F.struct(-F.col("_c"), label)).alias("known_label"))


def name_features(df: DataFrame) -> DataFrame:
    """``(person_id, feature)``: normalised first name and its endings, per distinct name."""
    pairs = df.where(F.col("name").isNotNull()).select("person_id", "name").distinct()
    first = F.split(normal_names(F.col("name")), " ").getItem(0)
    named = pairs.select("person_id", first.alias("_first")).where(F.col("_first") != "")
    feats = [F.concat(F.lit("first:"), F.col("_first"))]
    feats += [F.concat(F.lit(f"end{n}:"), F.substring(F.col("_first"), -n, n))
              for n in SUFFIX_LENGTHS]
    return named.select("person_id", F.explode(F.array(*feats)).alias("feature")).distinct()


def impute_unknown_gender(df: DataFrame, seed: int = 42, holdout_share: int = 5,
                          config: PeopleConfig = PEOPLE) -> DataFrame:
    """Naive Bayes over name features, trained on persons with a known label.

    Every person with a name gets a prediction. ``held_out`` marks persons without a
    known label and a seeded random ``1 / holdout_share`` of the others; only the rest
    train the model. The model is a table of per-feature label counts (one column per
    label); scoring joins each person's features with it and sums log-likelihoods per
    label, so nothing grows beyond features x labels.
    """
    labels = sorted(set(config.gender_labels.values()))
    persons = df.where(F.col("name").isNotNull()).select("person_id").distinct()
    base = persons.join(known_labels(df, config), "person_id", "left")
    draw = F.pmod(F.xxhash64(F.col("person_id"), F.lit(seed)), F.lit(holdout_share)) == 0
    base = materialize(base.withColumn("held_out", F.col("known_label").isNull() | draw))

    feats = materialize(name_features(df))
    train = feats.join(base.where(~F.col("held_out")).select("person_id", "known_label"),
                       "person_id")
    model = materialize(train.groupBy("feature")
                        .pivot("known_label", labels).agg(F.count(F.lit(1)))
                        .na.fill(0, subset=labels))
    # A handful of numbers: feature occurrences and training persons per label, and
    # the vocabulary size.
    per_label = {r.known_label: r.n for r in
                 train.groupBy("known_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    priors = {r.known_label: r.n for r in base.where(~F.col("held_out"))
              .groupBy("known_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    vocab = model.count()

    scored = feats.join(broadcast_if_small(model), "feature", "left")
    sums = scored.groupBy("person_id").agg(*[
        F.sum(F.log((F.coalesce(F.col(f"`{x}`"), F.lit(0)) + 1)
                    / F.lit(per_label.get(x, 0) + vocab))).alias(f"_ll_{i}")
        for i, x in enumerate(labels)])
    with_scores = base.join(sums, "person_id", "left")
    candidates = F.array(*[
        F.struct((F.lit(math.log(priors.get(x, 0) + 1))
                  + F.coalesce(F.col(f"_ll_{i}"), F.lit(0.0))).alias("score"),
                 F.lit(x).alias("label"))
        for i, x in enumerate(labels)])
    best = F.array_max(candidates).getField("label")
    return with_scores.select("person_id", "known_label", "held_out",
                              best.alias("predicted_label"))


def forecast_next_day_popularity(df: DataFrame, min_days: int = 14,
                                 window_days: int = 3) -> DataFrame:
    """For persons with at least ``min_days`` days with data: the last day's mean and a
    forecast from the mean of the ``window_days`` latest earlier daily means."""
    daily = daily_means(df)
    latest_first = Window.partitionBy("person_id").orderBy(F.desc("export_date"))
    ranked = daily.withColumn("_rn", F.row_number().over(latest_first))
    agg = ranked.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.max(F.when(F.col("_rn") == 1, F.col("export_date"))).alias("target_date"),
        F.max(F.when(F.col("_rn") == 1, F.col("avg_popularity"))).alias("actual"),
        F.avg(F.when(F.col("_rn").between(2, window_days + 1), F.col("avg_popularity")))
        .alias("forecast"))
    return (agg.where(F.col("_days") >= min_days)
            .select("person_id", "target_date", "actual", "forecast"))


def run_impute_unknown_gender(spark: SparkSession, root: str) -> DataFrame:
    return impute_unknown_gender(tables.person_updates(spark, root))


def run_forecast_next_day_popularity(spark: SparkSession, root: str) -> DataFrame:
    return forecast_next_day_popularity(tables.person_updates(spark, root))
