"""Encoding and decoding of whole texts with a SentencePiece vocabulary, as a Unigram model.

The best segmentation of a text has the highest sum of its pieces' log scores
(Viterbi).  Pieces are found with a double-array trie.  A piece holds blanks at
its start only, so a text falls apart into units (blanks and the word after
them) that are segmented alone; each distinct unit of a chunk is segmented
once, and all units advance through the trie and the recursion together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.words import chunks, span_hashes, text_buffer
from strata.sources.tables import read_table

# How much worse than the rarest piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
# Units up to this many bytes are segmented side by side, longer ones each alone.
_SIDE_BY_SIDE = 64
# Bytes of text encoded at once; the arrays in between take about a hundred times as much memory.
_CHUNK = 1 << 19


@dataclass
class Vocabulary:
    """Pieces as a double-array trie: a state's child for byte c is ``base[state] + c`` if ``check`` there names the state."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    longest: int
    text: np.ndarray
    text_at: np.ndarray


def _double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tree: list[dict[int, int]] = [{}]
    ids = [-1]
    for key, value in keys.items():
        node = 0
        for c in key:
            if c not in tree[node]:
                tree[node][c] = len(tree)
                tree.append({})
                ids.append(-1)
            node = tree[node][c]
        ids[node] = value
    used = bytearray(4 * len(tree) + 1024)
    used[0] = 1
    base, place, free, tail = [0] * len(tree), {0: 0}, 1, 1
    for node in _wide_first(tree):
        codes = sorted(tree[node])
        free = used.find(0, free)
        at, tries = max(free, codes[0] + 1), 0
        while used[at] or any(used[at - codes[0] + c] for c in codes):
            tries += 1
            at = used.find(0, at + 1) if tries < 50 else max(tail, codes[0] + 1)
        base[node] = at - codes[0]
        for c in codes:
            used[base[node] + c] = 1
            place[tree[node][c]] = base[node] + c
        tail = max(tail, base[node] + codes[-1] + 1)
        if tail + 512 > len(used):
            used.extend(bytes(len(used)))
    size = max(place.values()) + 257
    states = np.zeros((2, size), dtype=np.int32)
    check = np.full(size, -1, dtype=np.int32)
    piece = np.full(size, -1, dtype=np.int32)
    for node, state in place.items():
        states[0, state] = base[node]
        piece[state] = ids[node]
        for child in tree[node].values():
            check[place[child]] = state
    return states[0], check, piece


def _wide_first(tree: list[dict[int, int]]) -> list[int]:
    return sorted((n for n, kids in enumerate(tree) if kids), key=lambda n: -len(tree[n]))


def vocabulary(pieces: list[str], scores: list[float], byte_ids: list[int]) -> Vocabulary:
    """Build the trie of ``pieces`` (blank marker U+2581; empty strings are no pieces) with their log scores.

    ``byte_ids`` are the ids of the 256 byte pieces, which spell characters
    that no piece covers.
    """
    keys, spelled = {}, []
    single = {i: b for b, i in enumerate(byte_ids)}
    for i, text in enumerate(pieces):
        raw = bytes([single[i]]) if i in single else text.replace("▁", " ").encode()
        spelled.append(raw)
        if i not in single and raw:
            if b" " in raw.lstrip(b" "):
                raise ValueError(f"piece {text!r} holds a blank after other characters")
            keys[raw] = i
    base, check, piece = _double_array(keys)
    lengths = [len(x) for x in spelled]
    return Vocabulary(base, check, piece, np.array(scores, dtype=np.float64), np.array(byte_ids, dtype=np.int32),
                      max(map(len, keys)), np.frombuffer(b"".join(spelled), dtype=np.uint8),
                      np.append(0, np.cumsum(lengths)))


def load_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file.

    A Unigram model brings its log scores.  The scores of a BPE model only rank
    its pieces; they become log probabilities by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
    pieces = ["" if special[i] else model.id_to_piece(i) for i in range(n)]
    bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(model.is_byte(i) for i in bytes_):
        raise ValueError("the vocabulary has no byte pieces")
    scores = np.array([model.get_score(i) for i in range(n)])
    normal = np.array([bool(p) for p in pieces])
    normal[bytes_] = False
    if (scores[normal] == np.round(scores[normal])).all():
        order = np.argsort(np.argsort(-scores[normal], kind="stable"))
        scores[normal] = -np.log((order + 1) * np.log(normal.sum() + 1))
    return vocabulary(pieces, scores.tolist(), bytes_)


def _candidates(v: Vocabulary, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every piece at every character: start, length, id and score; bytes where no piece is one character long.

    ``stops`` holds for each byte where its unit ends.
    """
    begins = (data & 0xC0) != 0x80
    at = np.flatnonzero(begins)
    nexts = np.append(at[1:], len(data))
    width = nexts - at
    state = np.zeros(len(at), dtype=np.int32)
    covered = np.zeros(len(at), dtype=bool)
    row = np.arange(len(at))
    found = []
    for depth in range(v.longest):
        place = at[row] + depth
        inside = place < stops[at[row]]
        row, place, state = row[inside], place[inside], state[inside]
        if not len(row):
            break
        step = v.base[state] + data[place]
        good = v.check[step] == state
        row, state = row[good], step[good]
        ids = v.piece[state]
        hit = ids >= 0
        found.append((at[row[hit]], np.full(hit.sum(), depth + 1), ids[hit], v.scores[ids[hit]]))
        covered[row[hit][width[row[hit]] == depth + 1]] = True
    worst = v.scores.min() - UNKNOWN_PENALTY
    bare = np.repeat(~covered, width)
    spell = np.flatnonzero(bare)
    share = np.repeat(worst / width, width)[spell]
    found.append((spell, np.ones(len(spell), dtype=np.int64), v.byte_ids[data[spell]], share))
    return tuple(np.concatenate(x) for x in zip(*found))


def _segment(v: Vocabulary, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the best segmentation of each unit ``data[first[i]:first[i + 1]]``, and where each unit's ids begin."""
    lengths = np.diff(first)
    unit_of = np.repeat(np.arange(len(lengths)), lengths)
    start, length, ids, score = _candidates(v, data, first[1:][unit_of])
    # One place more than bytes in each unit: a unit's end is not the next one's start.
    source = start + unit_of[start]
    best = np.full(len(data) + len(lengths), -np.inf)
    best[first[:-1] + np.arange(len(lengths))] = 0.0
    back = np.zeros(len(best), dtype=np.int64)
    chosen = np.zeros(len(best), dtype=np.int32)
    ahead = start - first[:-1][unit_of[start]]
    long = lengths[unit_of[start]] > _SIDE_BY_SIDE
    side = np.flatnonzero(~long)
    side = side[np.argsort(ahead[side], kind="stable")]
    bounds = np.searchsorted(ahead[side], np.arange(_SIDE_BY_SIDE + 1))
    for low, high in zip(bounds[:-1], bounds[1:]):
        edge = side[low:high]
        total, target = best[source[edge]] + score[edge], source[edge] + length[edge]
        better = total > best[target]
        edge, target = edge[better], target[better]
        best[target], back[target], chosen[target] = total[better], length[edge], ids[edge]
    alone = np.flatnonzero(long)
    alone = alone[np.argsort(source[alone], kind="stable")]
    sums = dict.fromkeys((first[:-1] + np.arange(len(lengths)))[lengths > _SIDE_BY_SIDE].tolist(), 0.0)
    for s, n, i, x in zip(source[alone].tolist(), length[alone].tolist(), ids[alone].tolist(), score[alone].tolist()):
        if s in sums and sums[s] + x > sums.get(s + n, -np.inf):
            sums[s + n], back[s + n], chosen[s + n] = sums[s] + x, n, i
    # Walk back from every unit's end at once.
    place = first[1:] + np.arange(len(lengths))
    left = np.flatnonzero(lengths)
    steps = []
    while len(left):
        here = place[left]
        steps.append((left, chosen[here]))
        place[left] = here - back[here]
        left = left[place[left] > first[left] + left]
    if not steps:
        return np.zeros(0, np.int32), np.zeros(len(lengths) + 1, np.int64)
    units, picked = (np.concatenate(x[::-1]) for x in zip(*steps))
    order = np.argsort(units, kind="stable")
    return picked[order], np.append(0, np.cumsum(np.bincount(units, minlength=len(lengths))))


def _gather(values: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[at[w]:at[w + 1]]`` for each ``w`` in ``which``; also where each begins."""
    lengths = at[which + 1] - at[which]
    ends = np.append(0, np.cumsum(lengths))
    return values[np.repeat(at[which] - ends[:-1], lengths) + np.arange(ends[-1])], ends


def encode(v: Vocabulary, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Piece ids and row offsets of a text column, chunk by chunk; a text is encoded with one blank put before it, an empty one as nothing."""
    data, offsets = text_buffer(column)
    for low, high in chunks(offsets, _CHUNK):
        own = offsets[low:high + 1] - offsets[low]
        full = own[1:] > own[:-1]
        text = np.insert(data[offsets[low]:offsets[high]], own[:-1][full], 0x20)
        own = own + np.append(0, np.cumsum(full))
        begins = text == 0x20
        begins[1:] &= text[:-1] != 0x20
        begins[own[:-1][full]] = True
        units = np.flatnonzero(begins)
        stops = np.append(units[1:], len(text))
        _, sample, which = np.unique(span_hashes(text, units, stops), return_index=True, return_inverse=True)
        distinct, first = _gather(text, np.append(units, len(text)), sample)
        ids, at = _segment(v, distinct, first)
        ids, ends = _gather(ids, at, which)
        yield ids, ends[np.searchsorted(units, own)]


def decode(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Texts of runs of piece ids: markers become blanks, and the blank put before the text goes."""
    data, ends = _gather(v.text, v.text_at, ids)
    ends = ends[offsets]
    return [data[a + 1:b].tobytes().decode(errors="replace") if b > a else "" for a, b in zip(ends[:-1], ends[1:])]


def encode_texts(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Encode every ``text`` of ``docs`` and decode it again.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces``, ``decoded`` (the text that
    the ids give back) and ``exact`` (it equals the text).  A null text has null
    ids and decodes to null, exactly; an empty one has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, done = batch.column("text"), 0
            for ids, offsets in encode(shared.value, text):
                n = len(offsets) - 1
                own = text.slice(done, n)
                given = own.is_valid().to_numpy(zero_copy_only=False)
                decoded = decode(shared.value, ids, offsets)
                exact = [a == b for a, b in zip(decoded, own.fill_null("").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, n),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()),
                                              mask=pa.array(~given)),
                     pa.array(np.diff(offsets) * given, pa.int64()), pa.array(decoded, pa.string(), mask=~given), pa.array(exact)],
                    names=["doc_id", "piece_ids", "n_pieces", "decoded", "exact"])
                done += n

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece_ids array<int>, n_pieces long, decoded string, exact boolean")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they give its text back.

    ``model`` is a SentencePiece model file, by default ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), load_vocabulary(model)).drop("decoded")
