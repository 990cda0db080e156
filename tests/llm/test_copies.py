"""Near copies, repeated passages and near vectors against brute force, on small rows made up here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm.near_copies import near_copy_groups
from strata.llm.passages import drop_repeated_passages
from strata.llm.vectors import Graph, find_links, near_vector_groups
from strata.llm.work import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, component string, n long"


def _rows(seed=3):
    """Copies, edited copies, a passage shared by many texts, and odd texts."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    base, passage = text(90), text(45)
    rows = []
    for i in range(12):
        edited = list(base)
        for _ in range(i % 5):
            edited[rng.randrange(90)] = "changed"
        rows.append(" ".join(edited))
    rows += [" ".join(text(20) + passage + text(rng.randrange(30))) for _ in range(8)]
    rows += [" ".join(base).upper(), None, "", " \n\t ", "one", "one", "a b a b " * 40, "é ü " * 50, " ".join(text(6000))]
    return [(i * 7 % 101, t, "clash", 1) for i, t in enumerate(rows)]


def _groups(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_match_brute_force(spark):
    rows = _rows()
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + 4]) for j in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = _groups(sorted(sets), linked)
    got = near_copy_groups(spark.createDataFrame(rows, DOCS), shingle_words=4).collect()
    assert {tuple(r) for r in got} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("size", [9, 35])
def test_repeated_passages_match_brute_force(spark, size):
    rows = _rows()
    texts = {i: WORD.findall(t or "") for i, t, *_ in rows}
    seen = Counter(tuple(w[j:j + size]) for w in texts.values() for j in range(len(w) - size + 1))
    want = set()
    for i, w in texts.items():
        covered = {j + k for j in range(len(w) - size + 1) if seen[tuple(w[j:j + size])] > 1 for k in range(size)}
        kept = " ".join(x for j, x in enumerate(w) if j not in covered)
        want.add((i, len(w), len(covered), hashlib.sha256(kept.encode()).hexdigest(), kept))
    got = drop_repeated_passages(spark.createDataFrame(rows, DOCS), size).collect()
    assert {tuple(r) for r in got} == want


def test_passages_that_agree_in_half_their_hash_stay(spark):
    phrase = " ".join(f"p0{k}" for k in range(8))
    texts = [f"{phrase} t85622", f"{phrase} t41376"]  # the upper 32 bits of their hashes are equal
    got = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 9).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == dict(enumerate(texts))


@pytest.mark.parametrize("shard_size", [20, 1000])
def test_near_vectors_match_brute_force(spark, shard_size):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=16)
    vectors = [(centre + 0.12 * rng.normal(size=16)).tolist() for _ in range(50)] + rng.normal(size=(40, 16)).tolist()
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    labels = [None if i % 17 == 3 else i % 2 for i in range(len(vectors))]
    ids = [(i * 13) % 997 for i in range(len(vectors))]

    def cosine(a, b):
        return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))

    fine = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v) and labels[i] is not None]
    linked = [(ids[a], ids[b]) for a in fine for b in fine if ids[a] < ids[b] and labels[a] == labels[b]
              and len(vectors[a]) == len(vectors[b]) and cosine(vectors[a], vectors[b]) >= 0.98]
    links, root = Counter(x for pair in linked for x in pair), _groups(sorted(ids), linked)
    df = spark.createDataFrame(list(zip(ids, vectors, labels, ids)), "vec_id long, embedding array<double>, label int, id long")
    got = near_vector_groups(df, shard_size=shard_size).collect()
    assert {tuple(r) for r in got} == {(i, links[i], root[i], root[i] == i) for i in ids}


def test_graph_search_finds_what_a_full_comparison_finds():
    rng = np.random.default_rng(9)
    unit = np.repeat(rng.normal(size=(40, 24)), 10, axis=0) + 0.08 * rng.normal(size=(400, 24))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    truth = [set(np.flatnonzero(unit @ q >= 0.98)) for q in unit]
    found = find_links(Graph(unit[::2]), unit, 0.98, own=False)
    hits = sum(len({2 * int(x) for x in f} & t) for f, t in zip(found, truth))
    assert hits >= 0.9 * sum(len({x for x in t if x % 2 == 0}) for t in truth)


@pytest.mark.parametrize("own", [True, False])
def test_search_finds_rare_links_in_tight_clusters(own):
    """Pairs of near copies in crowds that are not quite similar enough; few audited queries have a link of their own."""
    rng = np.random.default_rng(4)
    crowd = np.repeat(rng.normal(size=(12, 24)), 100, axis=0) + 0.25 * rng.normal(size=(1200, 24))
    unit = np.concatenate([crowd, crowd[::40] + 0.02 * rng.normal(size=(30, 24))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    indexed, queries = (unit, unit) if own else (unit[:1200], unit[1200:])
    found = find_links(Graph(indexed), queries, 0.98, own, audits=50)
    truth = [np.flatnonzero(indexed @ q >= 0.98) for q in queries]
    assert sum(len(t) for t in truth) >= len(queries[:30]) and all(set(f) == set(t) for f, t in zip(found, truth))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_copy_groups(none).collect() == [] and drop_repeated_passages(none).collect() == []
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
