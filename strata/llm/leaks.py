"""Benchmark items leaked into documents, re-parameterised copies included.

Both sides are brought to a canonical template: numbers, names and units become
typed placeholders, a name of several words one.  Windows of the words and of the
template are looked up in every document; a document that holds most windows of
an item, or a long unbroken run of them, is aligned with it, and the values in
its slots must map onto the item's values consistently.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import _LOWER, CHUNK_BYTES, chunks, edges, span_hashes, text_buffer, windows
from strata.sources.tables import read_table

# Units of measure and money, singular and plural, that count as a slot after a number.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "kilogram", "kilograms", "ounce", "ounces", "pound", "pounds", "ton", "tons",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "cup", "cups",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "cent", "cents", "dollar", "dollars", "euro", "euros", "usd", "eur", "percent", "degrees",
    "meter", "meters", "metre", "metres", "kilometer", "kilometers", "mph", "kmh",
)
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


def _hash_words(texts: tuple[str, ...]) -> np.ndarray:
    data, offsets = text_buffer(pa.array(texts))
    return span_hashes(data, offsets[:-1], offsets[1:])


_UNIT_HASHES = np.sort(_hash_words(UNITS))


@dataclass
class Canonical:
    """Tokens of consecutive texts: ``plain`` word hashes, ``typed`` ones with slots replaced, and each text's first.

    In ``merged`` neighbouring names are one slot; ``values`` are the hashes of
    its tokens' words, ``owner`` the merged token of each plain one.
    """

    row: int
    plain: np.ndarray
    typed: np.ndarray
    first: np.ndarray
    merged: np.ndarray
    values: np.ndarray
    owner: np.ndarray
    merged_first: np.ndarray


def canonical(column: pa.Array) -> Iterator[Canonical]:
    """Lower-case words of a text column with numbers, capitalised words and units after numbers as typed slots."""
    data, offsets = text_buffer(column)
    for low, high in chunks(offsets, CHUNK_BYTES):
        part = data[offsets[low]:offsets[high]]
        own = offsets[low:high + 1] - offsets[low]
        starts, ends = edges(_ALNUM[part], own)
        number = (part[starts] >= 48) & (part[starts] <= 57) if len(starts) else np.zeros(0, bool)
        if number.any():  # 1,250.5 is one number
            rows = np.searchsorted(own, starts, side="right")
            tail = np.zeros(len(starts), dtype=bool)
            tail[1:] = (number[1:] & number[:-1] & (starts[1:] == ends[:-1] + 1) & np.isin(part[ends[:-1]], (44, 46))
                        & (rows[1:] == rows[:-1])) if len(starts) > 1 else False
            head = np.flatnonzero(~tail)
            ends = ends[np.append(head[1:], len(starts)) - 1]
            starts, number = starts[head], number[head]
        plain = span_hashes(_LOWER[part], starts, ends)
        typed = plain.copy()
        if len(starts):
            typed[(part[starts] >= 65) & (part[starts] <= 90)] = _NAME
            after = np.append(False, number[:-1])
            typed[after & (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, plain), len(UNITS) - 1)] == plain)] = _UNIT
            typed[number] = _NUMBER
        first = np.searchsorted(starts, own)
        head = np.ones(len(starts), dtype=bool)
        head[1:] = (typed[1:] != _NAME) | (typed[:-1] != _NAME)
        head[first[first < len(starts)]] = True
        heads = np.flatnonzero(head)
        stops = ends[np.append(heads[1:], len(starts)) - 1] if len(heads) else heads
        yield Canonical(low, plain, typed, first, typed[heads], span_hashes(_LOWER[part], starts[heads], stops),
                        np.cumsum(head) - 1, np.searchsorted(heads, first))


@dataclass
class Windows:
    """Sorted hashes of item windows with the item, the number of the window in it and the token it begins at."""

    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    begin: np.ndarray


@dataclass
class Items:
    """Benchmark items: for plain and for merged tokens the values, the templates and the windows."""

    ids: np.ndarray
    values: tuple[list[np.ndarray], list[np.ndarray]]
    typed: tuple[list[np.ndarray], list[np.ndarray]]
    counts: np.ndarray
    windows: tuple[Windows, Windows]
    widths: list[int]


def _window_keys(tokens: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    return span_hashes(tokens, begins, begins + size)


def compile_items(ids: list[int], texts: list[str | None], size: int) -> Items:
    """Template windows of ``size`` tokens; a shorter item is one window, an item without words none.

    Windows in which slots outnumber words say too little and are left out,
    unless the item has no others.
    """
    values, typed, counts, widths = ([], []), ([], []), [], {size}
    found: tuple[list, list] = ([], [])
    for part in canonical(pa.array(texts, pa.string())):
        for a, b in zip(part.first[:-1], part.first[1:]):
            p, t = part.plain[a:b], part.typed[a:b]
            width = min(size, len(p))
            begins = np.arange(len(p) - width + 1) if width else np.zeros(0, np.int64)
            slots = np.append(0, np.cumsum(t <= _UNIT))
            telling = begins[2 * (slots[begins + width] - slots[begins]) < width] if width else begins
            begins = telling if len(telling) else begins
            m = slice(part.owner[a], part.owner[b - 1] + 1) if width else slice(0, 0)
            merged, short = part.merged[m], min(size, m.stop - m.start)
            # A name at the end may leave fewer merged tokens than a window has; the last window stands for those.
            at = np.minimum(part.owner[begins + a] - m.start, len(merged) - short) if width else begins
            filled = np.append(0, np.cumsum(merged <= _UNIT))
            says = (2 * (filled[at + short] - filled[at]) < short) | (not len(telling) and len(merged) == len(p))
            for kind, tokens, own, to, places in ((0, p, begins, width, np.arange(len(begins))), (1, merged, at[says], short, np.flatnonzero(says))):
                found[kind].append((_window_keys(tokens, own, to), np.full(len(own), len(counts)), places, own))
                if len(own):
                    widths.add(to)
            values[0].append(p)
            values[1].append(part.values[m])
            typed[0].append(t)
            typed[1].append(merged)
            counts.append(len(begins))
    tables = []
    for rows in found:
        columns = [np.concatenate(x) for x in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 4
        order = np.argsort(columns[0], kind="stable")
        tables.append(Windows(*[x[order] for x in columns]))
    return Items(np.array(ids, dtype=np.int64), values, typed, np.array(counts), (tables[0], tables[1]), sorted(widths))


def _consistent(known: np.ndarray, own: np.ndarray, typed: np.ndarray) -> float:
    """Share of the slots whose value always stands for the same value of the other text."""
    slots = np.flatnonzero(typed <= _UNIT)
    if not len(slots):
        return 1.0
    pairs = Counter(zip(known[slots].tolist(), own[slots].tolist()))
    best: dict[int, int] = defaultdict(int)
    for (value, _), n in pairs.items():
        best[value] = max(best[value], n)
    return sum(best.values()) / len(slots)


def _longest_run(places: set[int]) -> int:
    """Most consecutive numbers."""
    best = 0
    for low in places:
        if low - 1 not in places:
            high = low
            while high in places:
                high += 1
            best = max(best, high - low)
    return best


def _matches(items: Items, part: Canonical, size: int, coverage: float, consistency: float, run: int) -> Iterator[tuple[int, int, float, float]]:
    """Row, item number, share of windows found and slot consistency of each leak."""
    # By row and item: the windows found, by kind of token and by how far the item is shifted.
    found: dict[tuple[int, int], dict[tuple[int, int], set[int]]] = defaultdict(lambda: defaultdict(set))
    streams = ((part.plain, part.first), (part.merged, part.merged_first))
    for kind, (tokens, first) in enumerate(streams):
        known = items.windows[kind]
        for width in items.widths if len(known.keys) else ():
            begins = windows(first, width)
            keys = _window_keys(tokens, begins, width)
            low = np.searchsorted(known.keys, keys)
            hit = np.flatnonzero(known.keys[np.minimum(low, len(known.keys) - 1)] == keys)
            rows = np.searchsorted(first, begins[hit], side="right") - 1
            for i, k, row in zip(hit.tolist(), low[hit].tolist(), rows.tolist()):
                while k < len(known.keys) and known.keys[k] == keys[i]:
                    found[row, int(known.item[k])][kind, int(begins[i] - known.begin[k])].add(int(known.place[k]))
                    k += 1
    for (row, item), shifts in found.items():
        share = len(set().union(*shifts.values())) / items.counts[item]
        if share < coverage and max(map(_longest_run, shifts.values())) < run - size + 1:
            continue
        # The item lies in the document where most windows put its start.
        kind, shift = max(shifts, key=lambda x: len(shifts[x]))
        values, typed, first = items.values[kind][item], items.typed[kind][item], streams[kind][1]
        own = part.values if kind else part.plain
        low, high = max(shift, first[row]), min(shift + len(values), first[row + 1])
        same = _consistent(values[low - shift:high - shift], own[low:high], typed[low - shift:high - shift])
        if same >= consistency:
            yield row + part.row, item, share, same


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, coverage: float = 0.8, consistency: float = 0.8,
               block_items: int = 20_000, run: int = 13) -> DataFrame:
    """Documents that hold a benchmark item, literally or with other numbers, names and units.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  A leak holds at least ``coverage`` of the item's windows of
    ``window`` tokens or ``run`` tokens of it without a break, and at least
    ``consistency`` of its slots map one value to one value.  Returns ``doc_id``, ``item_id``, ``coverage`` and ``consistency``, a
    row for each pair; repeated items each count.  Null, empty and blank texts
    neither leak nor are leaked.  The items are looked up in blocks of
    ``block_items``, so that what each task holds is bounded.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = max(1, -(-items.count() // block_items))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(compile_items(rows.column(0).to_pylist(), rows.column(1).to_pylist(), window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, leaks = batch.column("doc_id").to_pylist(), []
                if len(shared.value.windows[0].keys):
                    for part in canonical(batch.column("text")):
                        leaks += _matches(shared.value, part, window, coverage, consistency, run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[x[0]] for x in leaks], pa.int64()), pa.array([int(shared.value.ids[x[1]]) for x in leaks], pa.int64()),
                     pa.array([float(x[2]) for x in leaks], pa.float64()), pa.array([float(x[3]) for x in leaks], pa.float64())],
                    names=["doc_id", "item_id", "coverage", "consistency"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, coverage double, consistency double")
        out = part if out is None else out.union(part)
    return out


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
