"""Ask questions of the cleaned people rows in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.cleaning import clean_people
from marquee.sources import tables

VIEW = "people"

# People and mean popularity in each tier.
PEOPLE_BY_TIER = """
SELECT popularity_tier,
       count(*) AS person_count,
       count(DISTINCT person_id) AS distinct_people,
       avg(popularity) AS avg_popularity
FROM people
GROUP BY popularity_tier
"""


def ask(cleaned: DataFrame, statement: str = PEOPLE_BY_TIER, view: str = VIEW) -> DataFrame:
    """Register ``cleaned`` as a session-local view and return the statement's answer."""
    cleaned.createOrReplaceTempView(view)
    return cleaned.sparkSession.sql(statement)


def run_sql_over_view(spark: SparkSession, root: str) -> DataFrame:
    return ask(clean_people(tables.person_updates(spark, root)))
