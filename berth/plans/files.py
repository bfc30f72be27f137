"""CSV exchange of the labelled passenger table.

``csv_write`` writes the table as a folder of CSV parts with a header and reads it back with
the declared schema, which must give the table back exactly (nulls stay null, ``''`` stays
``''``, NaN stays NaN, quotes and commas inside names survive). ``csv_read`` reads the same
folder the way an analyst would receive it, with column types inferred from the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berth.sources import job_dir, labelled_passengers, new_version, read_csv, write_csv
from berth.sources.tables import LABELLED_SCHEMA

# Reading options that match how ``write_csv`` writes: inner quotes doubled, null as an
# unquoted empty field and '' as a quoted one. Spark's reader would also turn the quoted
# empty field into null unless its null marker is a character that never occurs in text.
# A record may span lines, as a text with a line break does.
CSV_READ_OPTIONS = {"escape": '"', "nullValue": "\u0000", "multiLine": "true"}


# A file whose records may span lines is read whole by one task, so none gets more rows.
ROWS_PER_FILE = 500_000


def _export(spark: SparkSession, tables_dir: str) -> str:
    """Write the labelled table as a new version of the export; returns its folder."""
    folder = new_version(f"{job_dir(spark, 'passenger_csv', tables_dir)}/passenger_train")
    write_csv(labelled_passengers(spark, tables_dir), folder, maxRecordsPerFile=str(ROWS_PER_FILE))
    return folder


def csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled table as CSV (a new version) and read it back typed."""
    return read_csv(spark, _export(spark, tables_dir), schema=LABELLED_SCHEMA, **CSV_READ_OPTIONS)


def csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table's CSV export read with inferred column types."""
    return read_csv(spark, _export(spark, tables_dir), **CSV_READ_OPTIONS)


# Reference SQL (DuckDB): both reads give the labelled table back unchanged.
PASSENGER_TABLE_SQL = "SELECT * FROM passenger_train"
