"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet and
read back as the next stage's documents, so a stage that fails can be run again alone.

1. language: texts without a letter go, and missing languages are filled in. Texts in a
   language that no document is labelled with stay.
2. near duplicates: one document of each class of near duplicates stays.
3. secrets: credentials in the texts are replaced by a placeholder.
4. mixture: documents are repeated or left out so that the sources reach their weights.
5. packing: what is left is cut and packed into training sequences. Each piece has the
   language of its document, so sequences can be chosen or weighed by language.

All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm import language, mixing, near_duplicates, packing, secret_scan
from berth.llm.support import keep, table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with a letter; ``lang`` is filled in where it is null.

    It stays null when no document has a language to learn from.
    """
    model = language.fit(docs)
    found = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_found", language.predict("text", model))
    learned = F.nullif("_found.lang_pred", F.lit(language.UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", learned)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    clean = docs.withColumn("text", secret_scan.redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mixture takes it."""
    numbered = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    copies = mixing.mix_sources(numbered, "_row").select(F.col("row").alias("_row"), "copies").where("copies > 0")
    repeated = numbered.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece's place in its sequence, and its document's ``lang``."""
    languages = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    return packing.pack_texts(docs).join(languages, "doc_id", "left")


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
