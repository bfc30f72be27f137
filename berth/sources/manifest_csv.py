"""Parse raw manifest CSV lines (one row per line) into typed passenger rows.

A file is all lines sharing a ``file_id``; line 1 is its header, which names the columns
and so decides the schema (labelled files carry ``Survived``). Parsing runs entirely in
Spark's native string functions, so it is distributed line by line: only the header row of
each file travels to the lines of that file (a join on ``file_id``), and a single huge file
is spread over as many tasks as its lines fill.

Rules:

* a leading byte order mark is dropped from line 1, and one trailing carriage return from
  every line;
* empty or all-white-space lines and repeats of the header are skipped;
* fields split on commas outside double quotes; a quoted field loses its outer quotes and
  a doubled quote inside becomes one; an empty unquoted field is null, ``""`` is ``''``;
* numbers may carry surrounding white space; text keeps its exact characters.

A data line is valid when it has the header's field count, an integer PassengerId, a class
of 1, 2 or 3, a 0/1 label (labelled files), integer or empty SibSp and Parch, and decimal,
``NaN`` or empty Age and Fare. Rejected lines keep their original text and the first rule
they break: ``field_count``, ``bad_id``, ``bad_class``, ``bad_label`` or ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth.operators.joins import join_checked
from berth.sources.tables import PASSENGER_FIELDS

BYTE_ORDER_MARK = "\ufeff"
# A comma is a separator when an even number of double quotes follows it on the line.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
# White space that may surround a number.
NUMBER_PADDING = " \t\n\r\f\u000b"
DECIMAL_TEXT = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|(?i:nan))$"

TYPED_COLUMNS = ["file_id", "line_no"] + [name for name, _ in PASSENGER_FIELDS]
QUARANTINE_COLUMNS = ["file_id", "line_no", "line", "reason"]
# Columns of ``parse_manifest_lines``: the typed row, the original line and the reason.
PARSED_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, kind) for name, kind in PASSENGER_FIELDS]
    + [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)


def _without_line_end(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def _split_fields(text: Column) -> Column:
    """Split on separators outside quotes. A line with an unclosed quote is closed at its end."""
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    balanced = F.when(quotes % 2 == 1, F.concat(text, F.lit('"'))).otherwise(text)
    return F.split(balanced, FIELD_SEPARATOR, -1)


def _field_value(raw: Column) -> Column:
    """Quoted fields lose their quotes (``""`` -> ``"``); empty unquoted fields are null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).when(raw == F.lit(""), F.lit(None)).otherwise(raw)


TEXT_COLUMNS = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
INTEGER_COLUMNS = {"PassengerId": "bigint", "Survived": "int", "Pclass": "int", "SibSp": "int", "Parch": "int"}
DECIMAL_COLUMNS = ["Age", "Fare"]
PARSED_COLUMNS = list(INTEGER_COLUMNS) + DECIMAL_COLUMNS + TEXT_COLUMNS


def _position(name: str) -> str:
    return f"_pos_{name}"


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id``, the header text, its field count, whether it is a
    labelled file, and the 1-based position of every passenger column (0 when absent).

    Positions are resolved here, once per file, so data lines only index into their fields.
    """
    line = F.col("line")
    header = _without_line_end(
        F.when(line.startswith(BYTE_ORDER_MARK), F.substring(line, F.lit(2), F.length(line) - 1)).otherwise(line)
    )
    names = F.transform(_split_fields(F.col("header_text")), _field_value)
    return (
        lines.filter(F.col("line_no") == 1)
        .select("file_id", header.alias("header_text"))
        .withColumn("_names", names)
        .select(
            "file_id",
            "header_text",
            F.size("_names").alias("_n_names"),
            F.array_contains("_names", F.lit("Survived")).alias("_labelled"),
            *[F.array_position("_names", F.lit(n)).cast("int").alias(_position(n)) for n in PARSED_COLUMNS],
        )
    )


def parse_manifest_lines(lines: DataFrame) -> DataFrame:
    """Every data line that is not skipped, typed, with ``reason`` null when it is valid.

    Columns: the typed passenger columns keyed by ``file_id, line_no``, the original
    ``line``, and ``reason``. Each step is a small projection (split, unquote all fields
    at once, pick by position, cast, validate), which keeps the generated code compact.
    """
    headers = file_headers(lines)
    data = (
        lines.filter(F.col("line_no") > 1)
        .withColumn("text", _without_line_end(F.col("line")))
        .filter(~F.col("text").rlike(r"^\s*\z"))
    )
    joined = join_checked(data, headers, "file_id").filter(F.col("text") != F.col("header_text"))
    values = joined.withColumn("_values", F.transform(_split_fields(F.col("text")), _field_value))

    def pick(name: str) -> Column:
        pos = F.col(_position(name))
        return F.when(pos > 0, F.try_element_at(F.col("_values"), pos))

    picked = values.select(
        "file_id",
        "line_no",
        "line",
        (F.size("_values") != F.col("_n_names")).alias("_bad_count"),
        "_labelled",
        *[pick(n).alias(n) for n in TEXT_COLUMNS],
        *[F.btrim(pick(n), F.lit(NUMBER_PADDING)).alias(f"_t_{n}") for n in list(INTEGER_COLUMNS) + DECIMAL_COLUMNS],
    )
    # Casting to an integer type is strict: optional sign and digits within range, else null.
    typed = picked.select(
        "*",
        *[F.col(f"_t_{n}").try_cast(kind).alias(n) for n, kind in INTEGER_COLUMNS.items()],
        *[
            F.when(F.col(f"_t_{n}").rlike(DECIMAL_TEXT), F.col(f"_t_{n}").try_cast("double")).alias(n)
            for n in DECIMAL_COLUMNS
        ],
    )

    def unreadable(name: str) -> Column:
        return F.col(f"_t_{name}").isNotNull() & F.col(name).isNull()

    reason = (
        F.when(F.col("_bad_count"), F.lit("field_count"))
        .when(F.col("PassengerId").isNull(), F.lit("bad_id"))
        .when(~F.coalesce(F.col("Pclass").isin(1, 2, 3), F.lit(False)), F.lit("bad_class"))
        .when(F.col("_labelled") & ~F.coalesce(F.col("Survived").isin(0, 1), F.lit(False)), F.lit("bad_label"))
        .when(
            unreadable("SibSp") | unreadable("Parch") | unreadable("Age") | unreadable("Fare"),
            F.lit("bad_number"),
        )
    )
    return typed.select(
        "file_id",
        "line_no",
        "PassengerId",
        F.when(F.col("_labelled"), F.col("Survived")).alias("Survived"),
        "Pclass",
        "Name",
        "Sex",
        "Age",
        "SibSp",
        "Parch",
        "Ticket",
        "Fare",
        "Cabin",
        "Embarked",
        "line",
        reason.alias("reason"),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed passenger rows keyed by ``file_id, line_no``."""
    return parsed.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines: original text and the first rule broken."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
