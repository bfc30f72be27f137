"""CSV input and output with headers, as the manifest files and submissions use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str
) -> DataFrame:
    """Read CSV files that carry a header row.

    With ``schema`` the columns are typed as declared; without it Spark infers types with
    one extra scan. Quoted fields may contain commas; empty unquoted fields read as null.
    ``options`` pass through to Spark's reader (for example ``escape='"'`` for files that
    double their inner quotes).
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as a folder of CSV parts with headers, replacing earlier output whole.

    Inner double quotes are written doubled (``""``), the common CSV convention, and text
    keeps its leading and trailing spaces, unless ``options`` say otherwise; such files read
    back exactly with ``escape='"'``.
    """
    writer = (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)
