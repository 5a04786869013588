"""The manifest tree against a plain one built level by level, over blocks small enough for several heights."""

import hashlib

import pytest
from pyspark.sql import functions as F

from humus.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of `nodes` and the siblings on each one's way to it."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // merkle.FAN * merkle.FAN
            siblings[k] += [x for i, x in enumerate(nodes[run: run + merkle.FAN], run) if i != place]
        at = [place // merkle.FAN for place in at]
        nodes = [digest("".join(nodes[k: k + merkle.FAN])) for k in range(0, len(nodes), merkle.FAN)]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {"en": 23, "de": 8, None: 1, "": 2, "-": 5, "ü": 3}
    rows = [(100 * i + k, None if k % 3 else "s", lang, None if k % 4 == 0 else k, None if k == 2 else f"ä{k}" * k, "x", 1)
            for i, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    rows += [rows[3], rows[3], (None, None, "en", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    wrong = F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = merkle.verify_documents(docs, merkle.document_leaf(n_chars=wrong), levels).collect()
    assert len(got) == len(rows)

    known = docs.collect()
    languages = sorted({r.lang for r in known}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in languages:
        leaves = sorted((r.doc_id is not None, r.doc_id or 0, plain_leaf(r)) for r in known if r.lang == lang)
        trees.append((leaves, *plain_tree([x[2] for x in leaves])))
    root, above = plain_tree([x[1] for x in trees])
    wanted = [(leaf[1] if leaf[0] else None, leaf[2], subroot, root, digest("".join(own + up)))
              for (leaves, subroot, siblings), up in zip(trees, above) for leaf, own in zip(leaves, siblings)]
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.leaf, r.subroot, r.root, r.proof)) for r in got)
    changed = {r.doc_id for r in known if r.doc_id is not None and r.doc_id % 5 == 0 and r.n_chars is not None}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == root) == r.verified for r in got)


def test_manifest_of_an_empty_table(spark):
    assert merkle.verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0
