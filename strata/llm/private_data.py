"""Personal data in texts: well-formed entities, and identifiers found by the company they keep.

Emails, IP addresses, card and phone numbers are recognised by their form.
They seed a bootstrap: the words before them are lexical patterns, and any
other token that looks like an identifier is a candidate.  Patterns and
candidates form a graph, in which patterns lend confidence to what they
introduce and gain it from what they introduced before.  Candidates after
patterns that stay confident are reported as ``id``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.work import stored
from strata.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Only the start of a run of digits can begin a match; that keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Letters and digits, also in groups, with a digit.  Only the start of a run of groups can begin a match.
_GROUPS = re.compile(r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][./-])(?=[A-Za-z]*+(?:[./-][A-Za-z]++)*+[./-]?[0-9])"
                     r"[A-Za-z0-9]++(?:[./-][A-Za-z0-9]++)*+")
# What may stand between the parts of one identifier besides that.
_BETWEEN = re.compile(r"\)?[\x20./-]?\(?")
_BEFORE = 2
_SPAN = "struct<start: int, end: int, kind: string>"
_FOUND = "struct<start: int, end: int, pattern: string, instance: string, seed: boolean>"


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        done = at + 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of every well-formed entity, ordered by start and kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 14 <= m.end() - m.start() <= 37:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _pattern(text: str, start: int) -> str:
    """The words before a place, in lower case and with digits as 0; empty at the start of a text."""
    before = text[max(0, start - 80):start].lower().split()
    return _DIGIT.sub("0", " ".join(before[-_BEFORE:]))


def _candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """Start, end and digest of all that could be an identifier: three digits or more, outside the ``taken`` spans.

    Parts of two characters or more may belong together over a blank or bracket.
    Where an identifier begins among them is open, so each part begins a candidate.
    """
    runs, known, low = [], iter(taken), (0, 0)
    for m in _GROUPS.finditer(text):
        start, end = m.span()
        while low and low[1] <= start:
            low = next(known, None)
        if low and end > low[0]:
            continue
        last = runs[-1][-1] if runs else None
        if (last and start - last[1] <= 3 and min(end - start, last[1] - last[0]) > 1 and _BETWEEN.fullmatch(text, last[1], start)
                and not (low and low[0] < start)):
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    found = []
    for run in runs:
        stop, digits, digest = run[-1][1], 0, b""
        for start, end in reversed(run):
            digits += sum(map(str.isdigit, text[start:end]))
            digest = hashlib.blake2b(text[start:end].encode() + b" " + digest, digest_size=12).digest()
            if digits >= 3:
                opened = text[start - 1:start] == "(" and text[end:end + 1] == ")"
                found.append((start - opened, max(stop, end + opened), digest.hex()))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))),
                        ("found", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()),
                                                      ("instance", pa.string()), ("seed", pa.bool_())])))])
    for batch in batches:
        spans, found = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = base_spans(text)
            spans.append([{"start": s, "end": e, "kind": k} for s, k, e in base])
            seen = [(s, e, hashlib.blake2b(text[s:e].encode(), digest_size=12).hexdigest(), True) for s, _, e in base]
            if _DIGIT.search(text):
                seen += [(*c, False) for c in _candidates(text, sorted((s, e) for s, _, e in base))]
            found.append([{"start": s, "end": e, "pattern": _pattern(text, s), "seed": seed, "instance": instance}
                          for s, e, instance, seed in seen])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(spans, schema.field(1).type),
                                          pa.array(found, schema.field(2).type)], schema=schema)


def confident_patterns(edges: DataFrame, rounds: int = 3, least: float = 0.5, support: int = 3) -> DataFrame:
    """Patterns that mostly introduce known or well-supported instances.

    ``edges`` holds each ``pattern`` with the ``instance`` it introduced and
    whether that is a ``seed``.  A seed's confidence is 1; another instance gets
    the mean confidence of its patterns, a pattern that of its instances, scaled
    down below ``support`` distinct ones.  Patterns under ``least`` after
    ``rounds`` rounds are left out.
    """
    edges = stored(edges.where("pattern <> ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "pattern_edges")
    scores = edges.select("pattern", "instance", F.col("seed").cast("double").alias("trust"))
    for left in range(rounds, 0, -1):
        patterns = scores.groupBy("pattern").agg(
            (F.avg("trust") * F.least(F.lit(1.0), F.count("*") / support)).alias("confidence"))
        if left == 1:
            return patterns.where(F.col("confidence") >= least)
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(F.avg("confidence").alias("mean"))
        scores = stored(edges.join(instances, "instance").select(
            "pattern", "instance", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")).alias("trust")), "pattern_scores")


def find_private_data(docs: DataFrame, rounds: int = 3, least: float = 0.5, support: int = 3) -> DataFrame:
    """Spans of personal data in every ``text`` of ``docs``: ``doc_id``, ``spans``, ``base``.

    ``base`` lists the well-formed entities, ``spans`` these and the identifiers
    found by context (kind ``id``), as structs of ``start``, ``end`` (characters,
    end exclusive) and ``kind`` in order.  Null and empty texts have none.
    """
    scanned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, f"doc_id long, spans array<{_SPAN}>, found array<{_FOUND}>"), "private_spans")
    found = scanned.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
    patterns = confident_patterns(found.select("pattern", "instance", "seed"), rounds, least, support)
    # Candidates with the same end are parts of one; the longest that a pattern introduces counts.
    more = (found.where("not seed").join(patterns, "pattern", "left_semi").groupBy("doc_id", "end").agg(F.min("start").alias("start"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", F.lit("id").alias("kind"))).alias("ids")))
    joined = scanned.select("doc_id", F.col("spans").alias("base")).join(more, "doc_id", "left")
    return joined.select("doc_id", "base", F.when(F.col("ids").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", "ids"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            F.array_position(F.array(*map(F.lit, KINDS)), a["kind"]).cast("int") - F.array_position(
                F.array(*map(F.lit, KINDS)), b["kind"]).cast("int")))).alias("spans"))


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced as one, by the kind that begins first.  All
    columns stay; ``n_chars`` is counted anew if there is one.
    """
    spans = find_private_data(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    ends = F.aggregate("__spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("done")), lambda done, s: F.when(
        s["start"] < done["done"], F.struct(done["out"].alias("out"), F.greatest(done["done"], s["end"]).alias("done"))).otherwise(
        F.struct(F.concat(done["out"], F.substring(F.col("text"), done["done"] + 1, s["start"] - done["done"]), F.lit("<"), s["kind"],
                          F.lit(">")).alias("out"), s["end"].alias("done"))))
    joined = docs.join(spans, docs["doc_id"] == spans["__id"], "left").withColumn("__masked", F.when(F.col("__spans").isNotNull(), ends))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.concat(
        "__masked.out", F.expr("substring(text, __masked.done + 1)")))
    masked = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(
            F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_private_data(read_table(spark, data_dir, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
