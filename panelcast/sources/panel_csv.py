"""Lossless CSV export of the panel, and a strict import that gives each rejected line a reason."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.ordering import RANGE_COLUMN, with_running_totals
from panelcast.schema import PANEL_SCHEMA, PANEL_COLUMNS

HEADER = ",".join(PANEL_COLUMNS)

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A([+-]?[0-9]++)(?:\.0*+)?\z"
_NUMERIC_NULL_TOKENS = ["", "NaN"]
_TEXT_COLUMNS = ["location", "region"]
_NUMERIC_COLUMNS = [
    name for name in PANEL_COLUMNS if name not in ["date", *_TEXT_COLUMNS]
]


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType = PANEL_SCHEMA
) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any malformed line."""
    # Names never contain a newline, so using it as nullValue keeps quoted empty names non-null.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue="\n")
    return reader.csv(path, mode="FAILFAST", enforceSchema=False)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files as ``file_name``, ``line_no`` and ``line_text`` rows.

    Large files are read as parallel splits; line numbers are derived from per-split line counts.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias(RANGE_COLUMN),
        F.monotonically_increasing_id().alias("position"),
        F.lit(1).alias("lines"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_running_totals(lines, ["file_name"], ["position"], ["lines"])
    return numbered_lines.select(
        "file_name", F.col("running_lines").alias("line_no"), "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed panel columns and add a validation ``outcome``.

    Headers and empty lines are skipped. The outcome is ``ok``, or the first of ``bad_shape``,
    ``bad_date``, ``no_location`` and ``bad_number`` that applies; rejected lines have null panel
    columns. Spark's CSV reader cannot distinguish these errors and accepts values such as ``1d``
    or ``Inf``.
    """
    text = F.col("line_text")
    raw_fields = {
        name: F.get("fields", position) for position, name in enumerate(PANEL_COLUMNS)
    }
    parsed_fields = {
        **{
            name: F.get("numbers", position)
            for position, name in enumerate(_NUMERIC_COLUMNS)
        },
        **{
            name: F.when(raw_fields[name] != "", raw_fields[name])
            for name in _TEXT_COLUMNS
        },
        "date": F.col("date"),
        "weather_code": F.col("weather_code"),
    }
    is_invalid_code = F.isnull("weather_code") & ~raw_fields["weather_code"].isin(
        _NUMERIC_NULL_TOKENS
    )
    outcome = (
        F.when(~F.array_size("fields").eqNullSafe(len(PANEL_COLUMNS)), "bad_shape")
        .when(F.col("date").isNull(), "bad_date")
        .when(parsed_fields["location"].isNull(), "no_location")
        .when(F.exists("numbers", F.isnan) | is_invalid_code, "bad_number")
        .otherwise("ok")
    )
    is_ok = F.col("outcome") == "ok"
    return (
        lines.filter(~text.isin("", HEADER))
        .withColumn("fields", _split_fields(text))
        .withColumns(
            {
                "numbers": F.transform(
                    F.array(*[raw_fields[n] for n in _NUMERIC_COLUMNS]), _parse_number
                ),
                "date": F.when(
                    raw_fields["date"].rlike(_ISO_DATE_PATTERN),
                    raw_fields["date"].try_cast("date"),
                ),
                "weather_code": _parse_integer(raw_fields["weather_code"]),
            }
        )
        .withColumn("outcome", outcome)
        .select(
            *lines.columns,
            "outcome",
            *[F.when(is_ok, parsed_fields[n]).alias(n) for n in PANEL_COLUMNS]
        )
    )


def _split_fields(text: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if its quotes are unbalanced."""
    raw_fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN))
    has_balanced_quotes = F.regexp_count(text, F.lit('"')) % 2 == 0
    simple_split = F.when(~text.contains('"'), F.split(text, ","))
    return simple_split.when(has_balanced_quotes, F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _parse_number(field: Column) -> Column:
    """Parse a finite decimal as a double; return null for a null token and NaN if invalid."""
    number = field.try_cast("double")
    is_finite = field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf)
    return F.when(is_finite, number).when(~field.isin(_NUMERIC_NULL_TOKENS), math.nan)


def _parse_integer(field: Column) -> Column:
    """Parse an integer such as ``61``, ``61.0`` or ``6.1e1``; return null for fractional values."""
    digits = F.regexp_extract(field, _INTEGER_PATTERN, 1)
    number = field.try_cast("double")
    exact_integer = F.when(digits != "", digits.try_cast("bigint"))
    return exact_integer.when(number % 1 == 0, number.try_cast("bigint"))
