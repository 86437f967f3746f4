"""Reading the feed tables from a folder of Parquet tables named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON_UPDATES = "person_updates"
EXPORT_FILES = "export_files"
ID_REDIRECTS = "id_redirects"
GENDER_CODES = "gender_codes"

# Columns of the people export, in export order.
PEOPLE_COLUMNS = ("name", "gender", "known_for_department", "original_name", "popularity")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def person_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PERSON_UPDATES)


def export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORT_FILES)


def id_redirects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ID_REDIRECTS)


def gender_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GENDER_CODES)
