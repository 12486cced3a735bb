"""The dataset manifest against a plain tree. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from thorax.llm import manifest

FIELDS = ("doc_id", "source", "text")
SCHEMA = "doc_id bigint, source string, text string, tree string, place string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(leaves):
    """Top of a tree and the steps of every leaf, level by level."""
    nodes, steps, owner = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(owner):
            run = at // 3 * 3
            steps[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 3])))
        nodes = [digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
        owner = [at // 3 for at in owner]
    return nodes[0], steps


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([d for _, d in sorted(groups[n])]) for n in names]
    root, outer = plain_tree([top for top, _ in trees])
    return root, sorted((d, top, steps + above) for n, (top, inner), above in zip(names, trees, outer)
                        for (_, d), steps in zip(sorted(groups[n]), inner))


def test_witnesses_equal_a_plain_tree(spark):
    rows = [(i, ("a", "a", "a", "b", None, "é", "Z")[i * i % 7], f"text {i}\n", "x", "y") for i in range(1200)]
    rows += [(5, "a", "other", "x", "y"), (5, "a", "other", "x", "y"), (None, "a", None, "x", "y"), (7000, "", "", "x", "y"),
             (7001, "lone", "w " * 9000, "x", "y")]
    got = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS)
    got = got.withColumn("folded", manifest.folded(F.col("leaf"), F.col("witness"))).collect()
    root, want = plain_manifest(rows)
    assert {r.root for r in got} == {root} == {r.folded for r in got}
    assert sorted((r.leaf, r.subroot, [tuple(s) for s in r.witness]) for r in got) == want


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 28, 729, 730])
def test_trees_of_any_size(n):
    import pyarrow as pa
    digests = [digest(str(i)) for i in range(n)]
    nodes, top = manifest.grown(pa.table({"digest": digests[:729], "nodes": [min(n, 729)] * min(n, 729)}))
    assert top == plain_tree(digests[:729])[0] and len(nodes) == min(n, 729)


def test_a_changed_row_does_not_verify(spark):
    rows = spark.createDataFrame([(i, "s", f"line {i}\n" if i % 2 else "plain", "", "") for i in range(20)], SCHEMA)
    received = manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.translate("text", "\n", ""))
    got = manifest.dataset_manifest(rows, FIELDS, received=received)
    same = got.select("id", (manifest.folded(F.col("received"), F.col("witness")) == F.col("root")).alias("same")).collect()
    assert {r.id for r in same if not r.same} == set(range(1, 20, 2))
    assert manifest.dataset_manifest(rows.limit(0), FIELDS).count() == 0
