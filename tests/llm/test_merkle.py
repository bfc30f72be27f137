"""Trees of digests against plain ones."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from berth.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[at : at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0]


def test_exchange_gives_every_node_its_root_and_path(spark):
    sizes = {"one": 1, "pair": 2, "run": 16, "more": 17, "uneven": 273, "large": 4370}
    leaves = {tree: [digest(f"{tree} {i}") for i in range(size)] for tree, size in sizes.items()}
    rows = [(tree, i, len(own), leaf, leaf) for tree, own in leaves.items() for i, leaf in enumerate(own)]
    given = spark.createDataFrame(rows, "tree string, place long, size long, digest string, leaf string")
    found = merkle.exchanged(given).collect()
    assert len(found) == len(rows)
    roots = {tree: plain_root(own) for tree, own in leaves.items()}
    for row in found:
        node = row.leaf
        for step in row.path:
            node = digest(step.before + node + step.after)
        assert node == row.digest == roots[row.tree]


def test_places_in_groups(spark):
    given = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.lit("most")).alias("own"), (F.col("id") * 7919 % 5000).alias("key"), F.lit(1).alias("range"))
    found = merkle.placed(given, "own", ["key"]).collect()
    for group in (None, "most"):
        rows = sorted((r for r in found if r.own == group), key=lambda r: r.key)
        assert [r.place for r in rows] == list(range(len(rows))) and {r["size"] for r in rows} == {len(rows)}


def test_altered_and_odd_rows(spark):
    # Made up for the test: nulls, repeated rows and a repeated key.
    rows = [(1, "a", "one"), (1, "a", "one"), (1, "a", "other"), (None, "a", None), (2, None, ""), (None, None, None)]
    given = spark.createDataFrame(rows, "id int, own string, text string").withColumn("root", F.lit("x"))
    leaf = merkle.row_digest("id", "text")
    claimed = F.when(F.col("text") == "other", merkle.row_digest("id", F.lit("altered"))).otherwise(leaf)
    found = merkle.manifest(given, F.col("own"), F.col("id"), leaf, claimed).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    assert [r.verified for r in sorted(found, key=lambda r: r.verified)] == [False] + [True] * 5
    assert merkle.manifest(given.limit(0), F.col("own"), F.col("id"), leaf).count() == 0
