"""Odd and empty tables: nulls in any column, empty and long texts, repeats, extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from berth.llm import fingerprints, language, licenses, mixing, near_duplicates, packing, pseudonyms, secret_scan, top_k, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, node string, size string, found string"
PROSE = "the quick brown fox jumps over the lazy dog near the old river bank today"
#: Made-up rows for the test: nulls, no letters, one very long text, repeated rows and ids.
ROWS = [
    (1, PROSE, "en", "a", 70), (1, PROSE, "en", "a", 70), (2, PROSE, None, "b", 70), (None, PROSE + " again", "en", None, None), (3, None, "en", "a", None),
    (4, "", None, "a", 0), (5, " \n\t ", "fr", "b", 4), (6, "123 456 ???", "fr", "b", 11), (7, "le chat noir dort sur la table de la cuisine", "fr", None, 44),
    (8, "wort und " * 60_000, "de", "a", 540_000), (9, "x" * 300_000, None, "a", 300_000), (10, "password = \"hunter22\" 4111 1111 1111 1111 a@b.example", "en", "c", 50),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(request.param))
    some = request.param == "odd"
    rows = [(*row, "r", "n", "s", "f") for row in ROWS] if some else []
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(1, 1, 1), (1, 1, 0), (None, 0, 1), (2, None, None), (7, 0, 0), (99, 1, 1)] if some else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (None, [0.5, 0.5]), (50, None), (51, [None, 1.0]), (52, [float("nan"), 1.0]), (53, [1.0]), (54, [-1.0, -1.0]), (55, [float("inf"), 0.0])]
    spark.createDataFrame(vectors if some else [], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, len(rows)


def rows(df):
    return [row.asDict() for row in df.collect()]


@pytest.mark.parametrize(
    "job", [language.document_languages, near_duplicates.near_duplicate_documents, secret_scan.document_secrets, toxicity.document_toxicity, mixing.mixed_documents, pseudonyms.pseudonymous_documents]
)
def test_one_row_per_document(spark, tables, job):
    folder, count = tables
    found = rows(job(spark, folder))
    assert len(found) == count
    if job is near_duplicates.near_duplicate_documents and count:
        classes = {row["doc_id"]: row["class_id"] for row in found}
        assert classes[1] == classes[2] == classes[None] == 1 and classes[3] == classes[4] == 3 and classes[5] == 5
    if job is language.document_languages and count:
        assert {row["doc_id"] for row in found if row["lang_pred"] == "und"} == {3, 4, 5, 6}


def test_packing_and_licenses(spark, tables):
    folder, count = tables
    packed = rows(packing.packed_documents(spark, folder))
    assert sum(row["piece"] == 0 for row in packed) == count
    assert licenses.document_licenses(spark, folder).count() == 0


def test_top_k(spark, tables):
    folder, count = tables
    found = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in rows(top_k.nearest_embeddings(spark, folder))]
    one = [(0, 1, 0, 81920), (0, 2, 53, 65536), (0, 3, None, 49152), (0, 4, 54, -98304)]
    assert sorted(found, key=str) == sorted(one * 2 if count else [], key=str)


def test_fingerprints(spark, tables):
    folder, count = tables
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("text", fingerprints.fingerprint("text").alias("fingerprint"))
    assert texts.select(F.count_distinct("fingerprint")).first()[0] == (8 if count else 0)
    assert fingerprints.near_fingerprints(texts).columns == ["fingerprint", "class"]


def test_pipeline(spark, tables):
    folder, count = tables
    packed = corpus_pipeline.run(spark, folder)
    assert {row["doc_id"] for row in rows(packed)} <= {1, 7, 8, 9, 10}
    assert packed.count() > 0 or not count


def test_unlabelled_corpus_is_kept(spark):
    texts = [(1, PROSE, None), (2, "le chat noir", None), (3, "123", None), (4, None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.identify_languages(spark, docs, "").collect())) == texts[:2]


def test_clashing_columns_stay(spark):
    """The tables have columns of the names that the operators use themselves."""
    docs = spark.createDataFrame([(1, "call 555-123-4567", "r", "n", "f", "x")], "doc_id long, text string, replaced string, _new string, _finds string, _node string")
    changed = pseudonyms.pseudonymized(docs, "a key").first()
    assert (changed["replaced"], changed["_new"], changed["_finds"], changed["_replaced"]) == ("r", "n", "f", 1)
    assert near_duplicates.without_near_duplicates(docs).collect() == docs.collect()


def test_runs_without_a_key_differ(spark, tmp_path):
    spark.createDataFrame([(1, "call 555-123-4567"), (2, "or 555-123-4567")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, other = ([row["text"][-12:] for row in pseudonyms.pseudonymous_documents(spark, str(tmp_path)).collect()] for _ in range(2))
    assert len(set(one)) == len(set(other)) == 1 and one != other


def test_packed_pieces_have_the_language_found(spark):
    """Made-up texts; the language of the last one is learned from the others."""
    texts = [(1, "the cat sat on the mat and the dog ran", "en"), (2, "le chat est sur la table avec le chien", "fr"), (3, "the dog and the cat ran on", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_languages(spark, docs, "")
    packed = corpus_pipeline.pack_sequences(spark, found, "").select("doc_id", "lang").collect()
    languages = {row["doc_id"]: row["lang"] for row in found.collect()}
    assert dict(map(tuple, packed)) == languages and len(packed) == 3 and languages[3] is not None
