"""The manifest's digests and proofs against a plain rebuilding, on documents made up here."""

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest as m

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string, proof int"


def _h(text):
    return sha256(text.encode()).hexdigest()


def _leaf(*fields):
    return _h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(nodes):
    """Root, and for each leaf its siblings from the leaf up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            siblings[leaf] += [n for j, n in enumerate(nodes) if j // 3 == i // 3 and j != i]
        nodes = [_h("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], siblings


def _rows(n):
    rng = random.Random(n)
    sources = [None, "", "é", "z", "a"]
    return [(i * 3, "hot" if i % 3 else rng.choice(sources), rng.choice([None, "en"]), rng.choice([None, i]),
             rng.choice([None, "", "a\nb", "long ü\n" * 50, f"text {i}"]), "clash", 1) for i in range(n)]


@pytest.mark.parametrize("n", [1, 2, 7, 300])
def test_manifest_matches_plain_rebuilding(spark, n):
    rows = _rows(n)
    groups = {}
    for r in sorted(rows):
        groups.setdefault(r[1], []).append((r[0], _leaf(*r[:5])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in groups[s]]) for s in names}
    root, above = _tree([trees[s][0] for s in names])
    want = {}
    for s, outer in zip(names, above):
        for (doc, leaf), inner in zip(groups[s], trees[s][1]):
            want[doc] = (leaf, trees[s][0], root, _h("".join(inner + outer)))
    damaged = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = m.manifest(spark.createDataFrame(rows, DOCS), damaged, depth=2).collect()  # small blocks, so that few rows make several rounds
    assert {r.doc_id: (r.leaf, r.subroot, r.root, _h(r.proof.translate(str.maketrans("", "", ",*;")))) for r in got} == want
    texts = {r[0]: r[4] for r in rows}
    for r in got:
        assert r.verified == (r.folded_root == root) == (crc32(str(r.doc_id).encode()) % 2 == 1 or "\n" not in (texts[r.doc_id] or ""))
        assert m.fold(r.leaf, r.proof) == root


def test_no_documents_and_repeated_rows(spark):
    assert m.manifest(spark.createDataFrame([], DOCS)).count() == 0
    row = (1, None, None, None, None, None, None)
    got = m.manifest(spark.createDataFrame([row, row, (None,) * 7], DOCS)).collect()
    assert len(got) == 3 and all(r.verified for r in got)
    assert {r.root for r in got} == {_h("".join([_leaf(*[None] * 5), _leaf(1, None, None, None, None), _leaf(1, None, None, None, None)]))}
