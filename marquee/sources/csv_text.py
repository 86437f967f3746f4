"""CSV parsing of whole file texts held in a DataFrame column, with built-in functions only.

Delivered export files arrive as rows ``(file_id, ..., body)`` where ``body`` is the
complete UTF-8 text of one CSV file. Parsing runs per row inside the scan stage (no
shuffle, no Python): a possessive, unrolled regular expression pulls out the records
(a line break inside double quotes stays inside its record), a second one splits the
fields of each record, and columns are bound by the header's names, so every file may
order or extend its columns differently.

Dialect: optional leading byte-order mark, LF or CRLF line ends, first non-blank record
is the header, fields in double quotes may hold commas, quotes (doubled) and line
breaks, empty and white-space-only lines are skipped.

The same parser reads CSV files from storage through ``read_csv_texts``, which loads
each file as one row (``wholetext``); ``read_csv_splittable`` is the reader for single
very large files, where Spark's own CSV reader splits the file across tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.joins import broadcast_if_small, materialize

# A quote opens a quoted section only at the start of a field; further on it is an ordinary
# character. Possessive quantifiers keep the match linear and free of deep recursion.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One record: fields parted by commas.
RECORD_PATTERN = rf'(?:{QUOTED})?+[^,\r\n]*+(?:,(?:{QUOTED})?+[^,\r\n]*+)*+'
# One field followed by its comma (a comma is appended to every record first).
FIELD_PATTERN = rf'((?:{QUOTED})?+[^,]*+),'
# Text that is a number as a whole, so that ``12d`` is not read as one.
NUMBER_PATTERN = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*$"
BLANK_PATTERN = r"^\s*$"
BYTE_ORDER_MARK = "﻿"

PEOPLE_TYPES = {"gender": "int", "popularity": "double"}


def records(text: Column) -> Column:
    """Array of the non-blank records of a CSV text, header first."""
    no_bom = F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")
    found = F.regexp_extract_all(no_bom, F.lit(RECORD_PATTERN), 0)
    return F.filter(found, lambda r: ~r.rlike(BLANK_PATTERN))


def unquote(field: Column) -> Column:
    """Strip the quotes around a field's quoted start and undouble the quotes inside it."""
    quoted = rf'(?s)^({QUOTED})(.*)$'
    section = F.regexp_extract(field, quoted, 1)
    inner = F.substring(section, F.lit(2), F.length(section) - 2)
    return F.when(field.startswith('"') & (section != ""), F.concat(
        F.replace(inner, F.lit('""'), F.lit('"')), F.regexp_extract(field, quoted, 2))).otherwise(field)


def typed(value: Column, kind: str) -> Column:
    """``value`` as ``kind``; text that is not such a value as a whole is NULL."""
    if kind == "double":
        value = F.when(value.rlike(NUMBER_PATTERN), value)
    return value.try_cast(kind)


def fields(record: Column) -> Column:
    """Array of the unquoted field texts of one record."""
    found = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(found, unquote)


def _split(files: DataFrame, text_col: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, ``header`` (array) and ``_data`` (array of record texts) of each file."""
    with_records = files.select(*keep, records(F.col(text_col)).alias("_records"))
    return with_records.select(
        *keep,
        F.coalesce(fields(F.try_element_at("_records", F.lit(1))),
                   F.array().cast("array<string>")).alias("header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"))


def header_and_rows(files: DataFrame, text_col: str = "body",
                    keep: tuple[str, ...] = ("file_id",),
                    admit=None) -> DataFrame:
    """One row per data record: ``keep`` columns, ``header`` (array), ``record_no``, ``values``.

    ``record_no`` is the 1-based position among the file's counted records. ``admit``,
    a function of (header column, data-record count column) returning a condition,
    keeps only files that pass it; it is evaluated on each file's own text, so gating
    needs no join against a verdict table and file texts never leave their task.
    """
    split = _split(files, text_col, keep)
    # The outer form, and no condition before it: Spark would test either ahead of the parse, and so parse
    # every text again for the test.
    data = F.col("_data") if admit is None else F.when(admit(F.col("header"), F.size("_data")), F.col("_data"))
    split = split.select(*keep, "header", data.alias("_data"))
    return split.select(*keep, "header", F.posexplode_outer("_data").alias("_pos", "_record")).where("_record is not null").select(
        *keep, "header", (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        fields(F.col("_record")).alias("values"))


def file_outline(files: DataFrame, text_col: str = "body",
                 keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per file: ``keep`` columns, ``header`` (array) and ``data_records`` count."""
    with_records = files.select(*keep, records(F.col(text_col)).alias("_records"))
    return with_records.select(
        *keep,
        F.coalesce(fields(F.try_element_at("_records", F.lit(1))),
                   F.array().cast("array<string>")).alias("header"),
        F.greatest(F.size("_records") - 1, F.lit(0)).cast("bigint").alias("data_records"))


def bind(rows: DataFrame, columns: tuple[str, ...], types: dict[str, str] | None = None,
         keep: tuple[str, ...] = ("file_id", "record_no")) -> DataFrame:
    """Bind record values to columns by exact header name.

    A column absent from the header is NULL; a short record gives NULL for its missing
    fields and surplus fields are ignored. Empty fields are NULL. Typed columns use
    ``try_cast``, so text that does not parse (such as ``n/a``) becomes NULL.
    """
    types = types or {}
    out = [F.col(k) for k in keep]
    for name in columns:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("values"), pos))
        value = F.nullif(raw, F.lit(""))
        if name in types:
            value = typed(value, types[name])
        out.append(value.alias(name))
    return rows.select(*out)


def extra_fields(header: Column, values: Column, known: tuple[str, ...]) -> Column:
    """Map of the non-empty fields in columns other than ``known``, whatever their names."""
    names = F.filter(F.array_except(header, F.array(*map(F.lit, known)).cast("array<string>")), lambda name: name != "")
    texts = F.transform(names, lambda name: F.nullif(
        F.try_element_at(values, F.array_position(header, name).cast("int")), F.lit("")))
    return F.map_filter(F.map_from_arrays(names, texts), lambda _, text: text.isNotNull())


def load_texts(files: DataFrame, columns: tuple[str, ...], admit=None, types: dict[str, str] | None = None,
               text_col: str = "body", keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Validate and load file texts in one pass over each.

    Each file gives a row with ``record_no`` 0 that holds its ``header`` and ``data_records``,
    the number of records after it. A file that ``admit`` lets through (as in ``header_and_rows``) is
    loaded: each record gives a row with its typed ``columns``, bound as in ``bind``, and the map
    ``extra`` of its other fields.
    """
    types = PEOPLE_TYPES if types is None else types
    data, n = F.col("_data"), F.size("_data").cast("bigint")
    loaded = data if admit is None else F.when(admit(F.col("header"), n), data).otherwise(F.array().cast("array<string>"))
    # The count is taken before records become rows, which would else carry the whole array along.
    counted = _split(files, text_col, keep).select(
        *keep, "header", n.alias("data_records"), F.concat(F.array(F.lit(None).cast("string")), loaded).alias("_loaded"))
    rows = counted.select(*keep, "header", "data_records", F.posexplode_outer("_loaded").alias("_pos", "_record"))
    rows = rows.select(*keep, "header", "data_records", F.col("_pos").cast("bigint").alias("record_no"),
                       fields(F.col("_record")).alias("values"))
    is_file = F.col("record_no") == 0
    extra = extra_fields(F.col("header"), F.col("values"), columns)
    return bind(rows.withColumns({"extra": F.when(~is_file, extra), "_header": F.when(is_file, F.col("header")),
                                  "data_records": F.when(is_file, F.col("data_records"))}), columns, types,
                keep=(*keep, "_header", "data_records", "record_no", "extra")).withColumnRenamed("_header", "header")


def parse_people_texts(files: DataFrame, columns: tuple[str, ...],
                       types: dict[str, str] | None = None, text_col: str = "body",
                       keep: tuple[str, ...] = ("file_id",), admit=None) -> DataFrame:
    """Typed people records of every file text (passing ``admit``), bound by header name."""
    rows = header_and_rows(files, text_col, keep, admit)
    return bind(rows, columns, PEOPLE_TYPES if types is None else types,
                keep=(*keep, "record_no"))


def _existing(path: str, read) -> DataFrame:
    """What ``read`` returns; a missing ``path`` raises ``FileNotFoundError``."""
    try:
        df = read()
        df.schema  # resolves the path now
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(path) from err
        raise
    return df


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV files from storage as ``(file_path, body)`` rows, one per file.

    A missing path raises ``FileNotFoundError``.
    """
    df = _existing(path, lambda: spark.read.text(path, wholetext=True))
    return df.select(F.input_file_name().alias("file_path"), F.col("value").alias("body"))


def load_csv_files(spark: SparkSession, path: str, columns: tuple[str, ...], admit=None,
                   types: dict[str, str] | None = None) -> DataFrame:
    """``load_texts`` for CSV files in storage, each of any size and with a header of its own.

    Many tasks share a large file, so no field may hold a line break. Lines are counted first, and only
    files that ``admit`` lets through are read again and parsed. Adds ``file_path``;
    ``record_no`` grows along a file but has gaps. A missing path raises ``FileNotFoundError``.
    """
    found = _existing(path, lambda: spark.read.text(path))
    lines = (found.select("_metadata.file_path", (F.col("_metadata.file_block_start") == 0).alias("_first_block"),
                          (F.monotonically_increasing_id() + 1).alias("_at"), F.regexp_replace("value", "^" + BYTE_ORDER_MARK, "").alias("_record"))
             .where(~F.col("_record").rlike(BLANK_PATTERN)))
    counts = materialize(lines.groupBy(F.col("file_path").alias("_path")).agg(
        F.min(F.when(F.col("_first_block"), F.col("_at"))).alias("_top"), (F.count("*") - 1).alias("data_records")))
    tops = materialize(lines.join(broadcast_if_small(counts), F.expr("_path = file_path and _top = _at")).select(
        "file_path", "_top", "data_records", fields(F.col("_record")).alias("header")))
    admitted = tops if admit is None else tops.where(admit(F.col("header"), F.col("data_records")))
    rows = lines.join(broadcast_if_small(admitted), "file_path").where("_at != _top").select(
        "file_path", "header", F.col("_at").alias("record_no"), fields(F.col("_record")).alias("values"))
    rows = rows.withColumn("extra", extra_fields(F.col("header"), F.col("values"), columns))
    loaded = bind(rows, columns, PEOPLE_TYPES if types is None else types, keep=("file_path", "record_no", "extra"))
    return tops.select("file_path", "header", "data_records", F.lit(0).cast("bigint").alias("record_no")).unionByName(
        loaded, allowMissingColumns=True)


def read_csv_splittable(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None,
                        types: dict[str, str] | None = None,
                        multi_line: bool = False) -> DataFrame:
    """Spark's CSV reader for large files sharing one header, bound by name.

    Without ``columns``, all columns of the header are read in its order. Every column is
    read as text, then typed with ``try_cast``; empty fields are NULL, and so is a wanted
    column absent from the header. ``multi_line`` enables quoted line breaks at the
    cost of reading each file in one task.
    """
    types = PEOPLE_TYPES if types is None else types
    raw = _existing(path, lambda: spark.read.option("header", True).option("escape", '"')
                    .option("multiLine", multi_line).option("inferSchema", False).csv(path))
    present = set(raw.columns)
    out = []
    for name in raw.columns if columns is None else columns:
        value = F.nullif(F.col(f"`{name}`"), F.lit("")) if name in present else F.lit(None).cast(T.StringType())
        if name in types:
            value = typed(value, types[name])
        out.append(value.alias(name))
    return raw.select(*out)
