"""The Merkle manifest against a tree built in plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pushlens.llm.manifest import digest, folded, manifest, proof_digest


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it, level by level."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(n for n, _ in run[:place]), "".join(n for n, _ in run[place + 1 :])))
        nodes = [(sha(*[n for n, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups = {}
    for lang, doc_id, text in rows:
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf_of(doc_id, text), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: tree([leaf for _, leaf, _ in sorted(groups[name])], fanout) for name in names}
    root, top = tree([trees[name][0] for name in names], fanout)
    return sorted(((doc_id, leaf, trees[name][0], root, tuple(proof + above)) for name, above in zip(names, top)
                   for (_, leaf, doc_id), proof in zip(sorted(groups[name]), trees[name][1])), key=repr)


@pytest.mark.parametrize("fanout, block, count", [(2, 4, 150), (3, 9, 200), (2, 1024, 30), (4, 7, 60)])
def test_equals_a_tree_in_plain_python(spark, fanout, block, count):
    draw = random.Random(fanout * block)
    rows = [(draw.choice(["en", "en", "en", "de", None, "", "é"]), draw.choice([None, *range(count)]),
             draw.choice([None, "", "same", f"text {draw.random()}", "é" * 5000])) for _ in range(count)]
    rows += [rows[0], rows[0], ("one row only", 1, "x")]
    # Columns named like those that the tree uses inside.
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, doc_id long, text string, place long, tree string")
    found = manifest(docs, "lang", ["doc_id"], digest(F.col("doc_id"), F.col("text")), {"doc_id": F.col("doc_id")}, fanout, block)
    found = found.withColumns({"again": folded(F.col("leaf"), F.col("proof")), "siblings": proof_digest(F.col("proof"))}).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found), key=repr) == expected(rows, fanout)
    assert all(r.again == r.root and r.siblings == sha(*[s for step in r.proof for s in step]) for r in found)


def test_changed_rows_lead_elsewhere_and_an_empty_table_nowhere(spark):
    docs = spark.createDataFrame([("en", i, f"text {i}") for i in range(9)], "lang string, doc_id long, text string")
    later = digest(F.col("doc_id"), F.when(F.col("doc_id") == 4, "another").otherwise(F.col("text")))
    leaf = digest(F.col("doc_id"), F.col("text"))
    found = manifest(docs, "lang", ["doc_id"], leaf, {"doc_id": F.col("doc_id"), "later": later}, block_leaves=2)
    assert [r[0] for r in found.where(folded(F.col("later"), F.col("proof")) != F.col("root")).collect()] == [4]
    assert manifest(docs.limit(0), "lang", ["doc_id"], leaf, {"doc_id": F.col("doc_id")}).collect() == []
    with pytest.raises(ValueError):
        manifest(docs, "lang", ["doc_id"], leaf, {}, fanout=1)
