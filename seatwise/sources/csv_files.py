"""Lossless reading and writing of spreadsheet-compatible CSV (RFC 4180)."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.columns import any_of
from seatwise.sources.schemas import to_ddl

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so cap their size.
_RECORDS_PER_FILE = 2_000_000

# Matches a field and its comma, anchored to the previous match. Possessive to avoid backtracking.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Accepted format for each type. Spark's casts alone also accept spaces and exponents.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read CSV files whose header matches ``columns``, failing on any malformed record."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        # Without a custom null sentinel, Spark also reads a quoted empty string as null.
        .options(nullValue=uuid4().hex, multiLine="string" in columns.values())
        # This option defaults to NUL, so a NUL character next to a quote would be dropped.
        .options(charToEscapeQuoteEscaping='"')
        .csv(path)
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def _try_cast_strict(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    pattern = _TYPE_PATTERNS[dtype.partition("(")[0]]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(dtype))


def parse_csv_lines(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each ``raw_line``, adding the typed ``columns`` and a ``malformed`` flag.

    Null, empty and header lines are dropped. A valid line has exactly one field per column, each
    either empty or valid for its type. Any other line is flagged as malformed and its parsed
    columns are null. Bad lines never fail the job.
    """
    line, fields = F.col("raw_line"), F.col("_fields")
    records_df = lines_df.where(
        (line != "") & ~line.startswith(f"{next(iter(columns))},")
    )
    split_df = records_df.withColumn(
        "_fields",
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
    )
    # Matching stops at the first misplaced quote, so check that the whole line was consumed.
    is_complete = (F.size(fields) == len(columns)) & (F.array_join(fields, ",") == line)
    unquoted_df = split_df.select(
        *lines_df.columns,
        is_complete.alias("_complete"),
        *[
            _unquote(F.get(fields, i)).alias(f"_{name}")
            for i, name in enumerate(columns)
        ],
    )
    typed_df = unquoted_df.withColumns(
        {
            name: _try_cast_strict(F.col(f"_{name}"), dtype)
            for name, dtype in columns.items()
        }
    )
    cast_failed = any_of(F.isnotnull(f"_{name}") & F.isnull(name) for name in columns)
    return typed_df.withColumn("malformed", ~F.col("_complete") | cast_failed).select(
        *lines_df.columns,
        "malformed",
        *[F.when(~F.col("malformed"), F.col(name)).alias(name) for name in columns],
    )
