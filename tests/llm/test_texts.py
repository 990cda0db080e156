"""Tokenising, licence notices, personal data, languages, toxicity, leaks and shards on small rows made up here."""

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import pieces
from strata.llm.languages import predict_languages, train_languages
from strata.llm.leaks import find_leaks
from strata.llm.licenses import TEMPLATES, license_templates, scan_licenses
from strata.llm.private_data import base_spans, find_private_data, mask_private_data
from strata.llm.shards import balanced_shards
from strata.llm.toxicity import score_toxicity, train_toxicity

ODD = [None, "", " ", "\n\n", "a" * 3000, "x▁y  z ", "日本語 🙂\x00", "word " * 30000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string, unit string")


def test_pieces_give_texts_back_and_score_best(spark):
    names = ["", "▁", "▁a", "ab", "abc", "▁ab", "c", "b", "a", "é"] + [f"<0x{b:02X}>" for b in range(256)]
    scores = [0, -3, -2.5, -2.2, -4, -4.1, -3, -3.2, -3.1, -5] + [-20.0] * 256
    vocab = pieces.vocabulary(names, scores, list(range(10, 266)))

    def best(text):
        raw, value = " " + text, [0.0] + [-np.inf] * (len(text) + 1)
        known = {n.replace("▁", " "): s for n, s in zip(names[1:10], scores[1:10])}
        for end in range(1, len(raw) + 1):
            for start in range(end):
                score = known.get(raw[start:end], -30.0 if end - start == 1 else -np.inf)
                value[end] = max(value[end], value[start] + score)
        return value[-1]

    rng = random.Random(1)
    texts = ["".join(rng.choice("abc é?") for _ in range(rng.randrange(1, 90))) for _ in range(200)]
    got = pieces.encode_texts(_docs(spark, texts + ODD), vocab).orderBy("doc_id").collect()
    assert all(r["exact"] for r in got) and [r["decoded"] for r in got] == texts + ODD
    for text, row in zip(texts, got):
        total = sum(-30.0 if i >= 10 and names[i] == "<0x3F>" else scores[i] for i in row["piece_ids"])
        assert total == pytest.approx(best(text))


def test_pieces_of_a_model_file(spark):
    vocab = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    row = pieces.encode_texts(_docs(spark, ["The quick brown fox"]), vocab).first()
    assert row["exact"] and row["n_pieces"] < 8


def test_pieces_of_many_texts_take_bounded_memory():
    vocab = pieces.vocabulary([""] * 10 + [""] * 256 + [" ", "a"], [0.0] * 10 + [-9.0] * 256 + [-1.0, -1.0], list(range(10, 266)))
    rng = random.Random(3)
    texts = [" ".join("a" * rng.randint(1, 9) for _ in range(400)) for _ in range(2000)]
    column = pa.array(texts)
    tracemalloc.start()
    try:
        rows = sum(len(offsets) - 1 for _, offsets in pieces.encode(vocab, column))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 100e6


def test_licences(spark):
    mit = next(t for n, t in TEMPLATES if n == "MIT" and len(t) > 500)
    texts = ["intro\nreleased under THE mit license!\nend", "first part\n\n" + mit.replace(". ", ".\n") + "\n\nlast part",
             "We released the licence plates under the bridge.", mit[:200], *ODD]
    got = {(r["doc_id"], r["unit"], r["license"]) for r in scan_licenses(_docs(spark, texts), license_templates(spark)).collect()}
    assert got == {(0, "line", "MIT"), (1, "paragraph", "MIT"), (1, "text", "MIT")}


def test_licences_within_longer_texts(spark):
    mit = next(t for n, t in TEMPLATES if n == "MIT" and len(t) > 500)
    blocks = mit.replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    prose = "This little tool for counting birds was written over many long winters"
    texts = [f"# Birds\n\n{prose}.\n\n{blocks}\n\n" + " ".join(f"bird {i}" for i in range(200)),
             f"{prose} and is released under the MIT License. {prose}.",
             f"Released under the MIT License.\n{prose}; parts are released under the MIT License, too.",
             f"{prose} and released under the bridge, the license of the software is not known.", *ODD]
    got = sorted((r["doc_id"], r["unit"], r["part"], r["license"]) for r in scan_licenses(_docs(spark, texts), license_templates(spark)).collect())
    assert got == [(0, "passage", 13, "MIT"), (1, "passage", 14, "MIT"), (2, "line", 0, "MIT"), (2, "passage", 19, "MIT")]


def _plain_spans(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for k, (kind, pattern) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), k, kind, m.end()))
    return [(s, kind, e) for s, _, kind, e in sorted(out)]


def test_base_spans_match_plain_patterns():
    rng = random.Random(4)
    parts = ["a@b.co", "_x", "@", ".", "-", " ", "+1 (555) 123-4567", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "7", "é", "00", "+"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 12)))
        assert base_spans(text) == _plain_spans(text), text
    assert base_spans("a" * 200_000 + "1" * 200_000) == []


def test_context_finds_unseen_identifiers(spark):
    # Invented addresses and member numbers.
    texts = [f"Please write to member {i} user{i}@mail.example soon" for i in range(12)]
    texts += ["Please write to member 5 QX77812345 soon", "the colour was ZZ99112233 here", *ODD]
    rows = find_private_data(_docs(spark, texts)).collect()
    spans = {r["doc_id"]: [(texts[r["doc_id"]][s["start"]:s["end"]], s["kind"]) for s in r["spans"]] for r in rows}
    assert spans[12] == [("QX77812345", "id")] and spans[13] == [] and len(rows) == len(texts)
    masked = {r["doc_id"]: r["text"] for r in mask_private_data(_docs(spark, texts)).collect()}
    assert masked[0] == "Please write to member 0 <email> soon" and masked[12] == "Please write to member 5 <id> soon"
    assert [masked[i] for i in range(14, len(texts))] == ODD


def test_context_finds_grouped_and_short_identifiers(spark):
    # Invented addresses and numbers.
    ids = ["555-123-4567", "(743) 555-3824", "123-45-6789", "1234 5678 90", "AB-1234", "K7712", "12/345/678", "9" * 70]
    texts = [f"you can reach me at user{i}@mail.example now" for i in range(12)]
    other = str.maketrans("0123456789", "1234567890")
    texts += [f"you can reach me at {x} now" for x in ids] + [f"the shelf holds {x.translate(other)} now" for x in ids] + ["12 345 " * 20_000 + "a.b--" * 20_000]
    rows = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in find_private_data(_docs(spark, texts)).collect()}
    assert [rows[12 + i] for i in range(len(ids))] == [[x] for x in ids]
    assert not any(rows[12 + len(ids) + i] for i in range(len(ids) + 1))


def test_languages_on_held_out_rows(spark):
    rng = random.Random(2)
    stems = {"aa": ["tho", "ing", "wha", "ked"], "bb": ["ción", "que", "los", "ado"], "cc": ["sch", "ung", "ein", "zu"]}
    rows = [(i, " ".join("".join(rng.choices(stems[k], k=2)) for _ in range(30)), k) for i, k in enumerate(list(stems) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id < 120"))
    got = predict_languages(docs.where("doc_id >= 120"), model).join(docs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.95
    odd = predict_languages(_docs(spark, [None, "", "12 34 …"]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    empty = train_languages(docs.where("lang is null"))
    assert {r["lang_pred"] for r in predict_languages(docs, empty).collect()} == {"und"}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words, toxic = [f"w{rng.randrange(300)}" for _ in range(40)], i % 6 == 0
        if toxic:  # a made-up insult
            words[rng.randrange(40)] = rng.choice(["grumblehead", "grumbler", "snotfink"])
        rows.append((i, " ".join(words), int(toxic) if i % 5 else None, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, truth int")
    scores = score_toxicity(docs.where("doc_id >= 400"), train_toxicity(docs.where("doc_id < 400"), docs)).join(docs, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.3) == (r["truth"] == 1) for r in scores]) > 0.97
    none = score_toxicity(_docs(spark, ODD), train_toxicity(docs, docs.where("toxic = 0")))
    assert none.where("score < 0.3").count() == len(ODD)


def test_leaks_with_other_values(spark):
    item = "Yesterday Alice bought 12 apples and 30 pears for 7 dollars at the old market near the river"
    changed = item.replace("Alice", "Robert").replace("12", "1,450").replace("30", "8").replace("dollars", "euros")
    texts = ["Some intro. " + item + " And more.", "so " + changed + " then", item.upper(), "Yesterday Alice bought apples at the shop", *ODD]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(_docs(spark, texts), benchmark).collect()}
    assert got == {(0, 5), (1, 5), (2, 5)}
    assert find_leaks(_docs(spark, texts), benchmark.where("item_id < 0")).collect() == []
    assert find_leaks(_docs(spark, texts), benchmark, block_items=1).count() == 3


def test_leaks_with_longer_names_and_in_part(spark):
    item = ("every week Alice sells some of the fresh eggs from her farm and then Robert carries all the others "
            "to a shop in town where they cost 3 dollars each")
    renamed = item.replace("Alice", "Mary Ann").replace("Robert", "John Paul Smith")
    quote = " ".join(item.split()[:19])
    texts = ["so " + renamed + " then", "they say " + quote + " but nothing else", "they say " + " ".join(item.split()[:8]) + " but not more",
             "Mary Ann Smith Went To Town", *ODD]
    benchmark = spark.createDataFrame([(5, item), (6, "ALICE BUYS EGGS AND SELLS THEM")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(_docs(spark, texts), benchmark).collect()} == {(0, 5), (1, 5)}


def test_shards_are_even_and_numbered(spark):
    rng = random.Random(8)
    rows = [(i, "same text" if i % 3 == 0 else None if i % 50 == 1 else "é" * rng.randrange(1, 400), f"s{i % 7 if i % 2 else 0}",
             None if i % 11 == 0 else "en", rng.random()) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars double")
    got = balanced_shards(docs, shards=5).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == {
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows}
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(5)]
    assert max(sizes) < 1.05 * min(sizes)
    for s in range(5):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    assert balanced_shards(docs.where(F.lit(False))).collect() == []


def test_equal_texts_share_a_shard(spark):
    """Pairs and small groups stay together; a group as large as several shards is spread and says so."""
    rng = random.Random(2)
    texts = [f"text {i} " * rng.randrange(1, 60) for i in range(400)]
    rows = texts + texts[:150] + texts[:40] + ["copied everywhere " * 9] * 900 + [None, ""]
    docs = spark.createDataFrame([(i, t, f"s{rng.randrange(5)}", "en", i, "clash") for i, t in enumerate(rows)],
                                 "doc_id long, text string, source string, lang string, n_chars int, shard string")
    got = balanced_shards(docs, shards=6).collect()
    places = {}
    for r in got:
        places.setdefault(rows[r["doc_id"]] or "", set()).add(r["shard"])
    assert {t for t, s in places.items() if len(s) > 1} == {rows[-3]} == {rows[r["doc_id"]] for r in got if r["spread"]}
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(6)]
    assert max(sizes) < 1.1 * min(sizes)
