"""Corpus jobs over the small tables, compared with plain single-process versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from berth.llm import fingerprints, language, licenses, mixing, near_duplicates, packing, pseudonyms, secret_scan, top_k, toxicity
from tests.conftest import tables_dir

SMALL = tables_dir("sf0.01")


@pytest.fixture(scope="module")
def documents():
    return pd.read_parquet(os.path.join(SMALL, "documents.parquet"))


def test_held_out_languages_are_right(spark, documents):
    found = language.document_languages(spark, SMALL).toPandas().merge(documents[["doc_id", "lang"]], on="doc_id")
    assert (found.held_out == found.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 3 == 1)).all()
    held = found[found.held_out]
    assert (held.lang == held.lang_pred).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_held_out_toxicity(spark):
    labels = pd.read_parquet(os.path.join(SMALL, "labels.parquet"))
    found = toxicity.document_toxicity(spark, SMALL).toPandas()
    assert len(found) == 1000 and (found.predicted == (found.score >= 0.5)).all()
    held = found[found.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held.toxic).mean() > 0.95


def test_near_duplicates_equal_all_pairs(spark, documents):
    found = near_duplicates.near_duplicate_documents(spark, SMALL).toPandas().set_index("doc_id").class_id
    shingles = {i: near_duplicates.weighted_shingles(t)[0] for i, t in zip(documents.doc_id, documents.text)}
    by_shingle: dict = {}
    for i, own in shingles.items():
        for shingle in own:
            by_shingle.setdefault(shingle, []).append(i)
    parent = {i: i for i in shingles}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    text = dict(zip(documents.doc_id, documents.text))
    for a, b in {(a, b) for ids in by_shingle.values() for a in ids for b in ids if a < b}:
        if near_duplicates.similarity(text[a], text[b]) >= 0.8:
            parent[max(top(a), top(b))] = min(top(a), top(b))
    assert found.to_dict() == {i: top(i) for i in parent}


def test_packing_is_gapless_and_near_its_bound(spark, documents):
    from tokenizers import Tokenizer

    found = packing.packed_documents(spark, SMALL).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for i, text in zip(documents.doc_id, documents.text):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found.itertuples()} == expected
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset.to_numpy() == np.r_[0, sequence.length.cumsum()[:-1]]).all()
        assert sequence.length.sum() <= 4096
    assert found.sequence_id.nunique() <= packing.fewest_bins(found.length.to_numpy(), 4096) + 1


def test_secrets_match_the_plain_patterns(spark, documents):
    found = secret_scan.document_secrets(spark, SMALL).toPandas().set_index("doc_id")
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in zip(documents.doc_id, documents.text):
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [s for *_, s in sorted(spans)]
        row = found.loc[i]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_mixture_reaches_its_targets(spark, documents):
    found = mixing.mixed_documents(spark, SMALL).toPandas()
    sizes = documents.assign(size=documents.text.map(lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t))))
    assert found.set_index("doc_id")["size"].to_dict() == sizes.set_index("doc_id")["size"].to_dict()
    own = sizes.groupby("source")["size"].sum().sort_index()
    weights = np.array([(5, 2, 1)[i % 3] for i in range(len(own))], float)
    targets, free = np.zeros(len(own)), np.ones(len(own), bool)
    while True:
        left = 1.5 * own.sum() - targets[~free].sum()
        targets[free] = left * weights[free] / weights[free].sum()
        over = free & (targets > 2 * own.to_numpy())
        if not over.any():
            break
        targets[over], free = 2 * own.to_numpy()[over], free & ~over
    by_source = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert np.allclose(by_source.target, targets)
    assert (abs(by_source.taken / by_source.target - 1) < 0.02).all()
    assert (found.taken <= 2 * found["size"]).all()
    again = mixing.mixed_documents(spark, SMALL).toPandas()
    assert again.set_index("doc_id").taken.to_dict() == found.set_index("doc_id").taken.to_dict()


def test_top_k_equals_all_products(spark):
    rows = pd.read_parquet(os.path.join(SMALL, "embeddings.parquet"))
    matrix = np.floor(np.stack(rows.embedding).astype(float) * 256).astype(int)
    expected = []
    for query in rows.vec_id[rows.vec_id % 50 == 0]:
        scores = matrix @ matrix[rows.vec_id == query][0]
        ranked = sorted((-s, v) for s, v in zip(scores, rows.vec_id) if v != query)[:5]
        expected += [(query, rank, v, -s) for rank, (s, v) in enumerate(ranked, 1)]
    assert sorted(map(tuple, top_k.nearest_embeddings(spark, SMALL).collect())) == sorted(expected)


def test_pseudonyms_are_restored_exactly(spark, documents):
    given = spark.createDataFrame(documents[["doc_id", "text"]][~documents.text.str.contains("@")])
    changed = pseudonyms.pseudonymized(given, "a key")
    assert changed.where("replaced > 0").count() > 5
    restored = pseudonyms.pseudonymized(changed.drop("replaced"), "a key", restore=True)
    assert {r.doc_id: r.text for r in restored.collect()} == {r.doc_id: r.text for r in given.collect()}


def test_every_license_line_is_found(spark, documents):
    found = licenses.document_licenses(spark, SMALL).toPandas()
    lines = documents.text.str.count(r"(?i)licensed under|released under the MIT")
    assert found.groupby("doc_id").size().to_dict() == dict(zip(documents.doc_id[lines > 0], lines[lines > 0]))


@pytest.mark.parametrize(
    "notice, expected",
    [
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        ("This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.", "CC-BY-SA-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("This work is licensed under the GNU Library General Public License, version 2.", "LGPL-2.0"),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
            "GPL-2.0",
        ),
        ("Licensed under the Apache License, Version 2.0", "Apache-2.0"),
        ("Released under the MIT License.", "MIT"),
    ],
)
def test_licenses_of_a_family_are_told_apart(notice, expected):
    text = f"Some words before 12 others. {notice} 3 more words follow."
    assert [found["license"] for found in licenses.find_licenses(text)] == [expected]


#: Made-up personal data for the test, one supported form each.
PERSONAL = ["03/14/1985", "1985-03-14", "14.03.1985", "+1 (555) 123-4567", "555-123-4567", "123-45-6789", "10.1.2.3", "4111 1111 1111 1111"]


def test_each_form_is_replaced_when_alone_in_a_text(spark):
    given = spark.createDataFrame([(i, f"Noted: {value} in Boston") for i, value in enumerate(PERSONAL)], "doc_id int, text string")
    changed = pseudonyms.pseudonymized(given, "a key")
    assert {r.doc_id: r.replaced for r in changed.collect()} == dict.fromkeys(range(len(PERSONAL)), 1)
    restored = pseudonyms.pseudonymized(changed.drop("replaced"), "a key", restore=True)
    assert {r.doc_id: r.text for r in restored.collect()} == {r.doc_id: r.text for r in given.collect()}


def test_near_fingerprints_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    values = []
    for _ in range(60):
        first = int.from_bytes(draw.bytes(16), "big")
        values += [first, *(first ^ sum(1 << int(bit) for bit in draw.choice(128, size, replace=False)) for size in (4, 8, 10, 11, 14))]
    parent = {value: value for value in values}

    def top(value):
        while parent[value] != value:
            value = parent[value]
        return value

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 10:
                parent[max(top(a), top(b))] = min(top(a), top(b))
    classes = [top(value) for value in values]
    expected = {f"{value:032x}": f"{own:032x}" for value, own in zip(values, classes) if classes.count(own) > 1}
    given = spark.createDataFrame([(f"{value:032x}",) for value in values], "fingerprint string")
    found = {row["fingerprint"]: row["class"] for row in fingerprints.near_fingerprints(given).collect()}
    assert found == expected and len(found) >= 240
