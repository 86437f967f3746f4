"""Decoding and banding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig


def gender_label(code: Column, config: PeopleConfig = PEOPLE) -> Column:
    """First-match decode of a gender code; 0, NULL and unlisted codes give ``unknown``."""
    expr = None
    for value, label in config.gender_labels.items():
        expr = (F.when(code == value, label) if expr is None
                else expr.when(code == value, label))
    if expr is None:
        return F.lit(config.unknown)
    return expr.otherwise(config.unknown)


def popularity_tier(score: Column, config: PeopleConfig = PEOPLE) -> Column:
    """Band a score by inclusive lower bounds; NULL and low scores give ``unknown``.

    Spark orders NaN above every number, so a NaN score lands in the top tier.
    """
    expr = None
    for bound, label in config.tiers:
        cond = score >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(config.unknown)
    return expr.otherwise(config.unknown)


def valid_score(score: Column) -> Column:
    """True for a usable score: not NULL and not NaN."""
    return score.isNotNull() & ~F.isnan(score)
