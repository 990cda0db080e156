"""Licence notices in documents, by Dice coefficient over word bigrams, in DataFrame operations only.

Documents are cut into lines, paragraphs and whole texts.  A part is compared
only with templates of a size that could still reach the threshold, and only
through the bigrams it shares with them.  Notices inside longer parts or across
several are found as passages: stretches of words that begin and end with
bigrams of a template.  Most texts are put aside earlier: they hold none of the
telling words without which no template can be matched.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

_LINE, _PARAGRAPH = r"\n", r"\n[ \t\r]*\n"
_PASSAGE = "doc_id long, unit string, part int, license string, template int, dice double, line int, paragraph int"

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")

# Licence id and notice, as their publishers word them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. " + _AS_IS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)


def license_templates(spark: SparkSession) -> DataFrame:
    """The known notices: ``license``, ``template`` (its number) and ``text``."""
    return spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(i).alias("template"), F.lit(text).alias("text"))
        for i, (name, text) in enumerate(TEMPLATES)])).alias("t")).select("t.*")


def _words(text: Column) -> Column:
    """Lower-case words; everything but letters and digits separates."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; a single word stands alone."""
    return F.array_distinct(F.when(F.size(words) > 1, _pairs(words)).otherwise(words))


def telling_words(bigrams: list[list[str]], threshold: float) -> list[str]:
    """Words of which every similar enough text holds at least one.

    A text with ``threshold`` of its bigrams in common lacks only some of a
    template's bigrams.  Its longest words are taken until they touch more than
    that, so a text without any of them cannot be similar.
    """
    chosen: set[str] = set()
    for own in bigrams:
        may_lack = len(own) * (1 - threshold / (2 - threshold))
        touched = {b for b in own if chosen & set(b.split(" "))}
        left = Counter(w for b in own for w in b.split(" "))
        for word in sorted(left, key=lambda w: (-len(w), w)):
            if len(touched) > may_lack:
                break
            chosen.add(word)
            touched |= {b for b in own if word in b.split(" ")}
    return sorted(chosen)


def _part_of(word: Column, pattern: str) -> Column:
    """Number of the part of ``text`` that holds its ``word``-th word, counted from 0."""
    def step(at: Column, body: Column) -> Column:
        left = at["left"] - F.size(_words(body))
        return F.when(at["left"] < 0, at).otherwise(F.struct(left.alias("left"), (at["part"] + (left >= 0).cast("int")).alias("part")))

    return F.aggregate(F.split("text", pattern), F.struct(word.alias("left"), F.lit(0).alias("part")), step)["part"]


def _passages(texts: DataFrame, known: list[Row], threshold: float) -> DataFrame:
    """The stretches of words most similar to a template, wherever they begin and end.

    A stretch only gains by taking in a neighbouring bigram of the template, so
    those from the first of a run of such bigrams to the last of the same or a
    later run are compared.  Bigrams that are not the template's count each time.
    Of overlapping passages the one with most bigrams in common stays.
    """
    known = [r for r in known if r["pairs"] > 0]
    if not known:
        return texts.sparkSession.createDataFrame([], _PASSAGE)
    templates = F.array(*[F.struct(
        F.lit(r["license"]).alias("license"), F.lit(r["template"]).alias("template"), F.lit(r["size"]).alias("size"),
        F.lit(math.ceil(r["size"] * threshold / (2 - threshold) - 1e-9)).alias("need"),
        F.lit(int(r["pairs"] * (2 - threshold) / threshold)).alias("reach"),
        F.array(*map(F.lit, r["bigrams"])).alias("bigrams")) for r in known])
    every = sorted({b for r in known for b in r["bigrams"]})
    hits = texts.select("doc_id", "text", F.filter(
        F.transform(_pairs(_words(F.col("text"))), lambda b, i: F.struct(i.alias("at"), b.alias("bigram"))),
        lambda h: h["bigram"].isin(every)).alias("hits"))
    likely = hits.select("doc_id", "text", "hits", F.explode(F.filter(
        templates, lambda t: F.size(F.array_intersect(F.col("hits.bigram"), t["bigrams"])) >= t["need"])).alias("t"))
    own = likely.select("doc_id", "text", "t", F.filter("hits", lambda h: F.array_contains("t.bigrams", h["bigram"])).alias("own"))

    def at(i: Column) -> Column:
        return F.get(F.col("own.at"), i)

    places = F.sequence(F.lit(0), F.size("own") - 1)
    runs = own.select("doc_id", "text", "t", "own", F.filter(places, lambda i: (i == 0) | (at(i - 1) < at(i) - 1)).alias("firsts"),
                      F.filter(places, lambda i: (i == F.size("own") - 1) | (at(i + 1) > at(i) + 1)).alias("lasts"))

    def compared(first: Column, last: Column) -> Column:
        both = F.size(F.array_distinct(F.slice(F.col("own.bigram"), first + 1, last - first + 1)))
        foreign = at(last) - at(first) - (last - first)
        return F.struct((2 * both / (both + foreign + F.col("t.size"))).alias("dice"), both.alias("both"),
                        at(first).alias("first"), (at(last) + 1).alias("last"))

    def best(first: Column, run: Column) -> Column:
        ends = F.filter(F.slice("lasts", run + 1, F.col("t.reach")), lambda last: (
            last - first + 1 >= F.col("t.need")) & (at(last) - at(first) < F.col("t.reach")))
        return F.when(at(first + F.col("t.need") - 1) - at(first) < F.col("t.reach"),
                      F.array_max(F.transform(ends, lambda last: compared(first, last))))

    found = runs.select("doc_id", "text", "t.license", "t.template", F.explode(F.filter(
        F.transform("firsts", best), lambda p: p["dice"] >= threshold)).alias("p"))
    lines, paragraphs = (F.when(_part_of(F.col("p.first"), x) == _part_of(F.col("p.last"), x), _part_of(F.col("p.first"), x))
                         for x in (_LINE, _PARAGRAPH))
    ranked = found.select("doc_id", F.struct(
        -F.col("p.both"), -F.col("p.dice"), "template", "license", F.col("p.first").alias("first"), F.col("p.last").alias("last"),
        F.col("p.dice").alias("dice"), lines.alias("line"), paragraphs.alias("paragraph")).alias("p"))
    listed = ranked.groupBy("doc_id").agg(F.array_sort(F.collect_list("p")).alias("all"))
    apart = F.aggregate("all", F.slice("all", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: (k["first"] <= p["last"]) & (p["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(p))))
    return listed.select("doc_id", F.explode(apart).alias("p")).select(
        "doc_id", F.lit("passage").alias("unit"), F.col("p.first").alias("part"), "p.license", "p.template", "p.dice", "p.line", "p.paragraph")


def scan_licenses(docs: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Parts of documents whose wording is that of a licence template.

    ``docs`` needs ``doc_id`` and ``text``, ``templates`` needs ``license``,
    ``template`` and ``text``.  Parts are every line, every paragraph of several
    lines (``part`` counts them from 0) and a whole text of several paragraphs.
    Returns ``doc_id``, ``unit`` (``line``, ``paragraph``, ``text``), ``part``,
    ``license``, ``template`` and ``dice``, the share of bigrams in common, for
    the most similar template of each part at ``threshold`` or more; of equally
    similar ones the smallest number.  A notice that is no such part, but lies in
    a longer one or runs over several, is a ``passage``, and ``part`` the number of
    its first word.  Null and empty texts match nothing.
    """
    bounds = (threshold / (2 - threshold), (2 - threshold) / threshold)
    known = templates.select("license", "template", _words(F.col("text")).alias("words")).select(
        "license", "template", (F.size("words") - 1).alias("pairs"), _bigrams(F.col("words")).alias("bigrams")).select(
        "license", "template", "pairs", F.size("bigrams").alias("size"), "bigrams")
    notices = known.where("size > 0").collect()
    wording = [r["bigrams"] for r in notices]
    least, most = min(map(len, wording), default=1), max(map(len, wording), default=0)
    telling = "(?<![a-z0-9])(?:" + "|".join(map(re.escape, telling_words(wording, threshold))) + ")"

    def parts(unit: str, pattern: str, several: str | None) -> Column:
        each = F.transform(F.split("text", pattern), lambda body, i: F.struct(
            F.lit(unit).alias("unit"), i.alias("part"), body.alias("body")))
        return F.filter(each, lambda p: p["body"].rlike(several)) if several else each

    texts = docs.where(F.lower("text").rlike(telling))
    units = texts.select("doc_id", F.explode(F.concat(
        parts("line", _LINE, None), parts("paragraph", _PARAGRAPH, r"\S[^\n]*\n"),
        parts("text", r"\z", _PARAGRAPH))).alias("p")).where(
        F.lower("p.body").rlike(telling)).select("doc_id", "p.unit", "p.part", _words(F.col("p.body")).alias("words"))
    # A part has at least as many words as distinct bigrams, so short ones go before bigrams are built.
    sized = (units.where(F.size("words") >= F.lit(least * bounds[0])).select("doc_id", "unit", "part", _bigrams(F.col("words")).alias("bigrams"))
             .withColumn("n", F.size("bigrams")).where(F.col("n").between(least * bounds[0], most * bounds[1])))
    ours = sized.select("doc_id", "unit", "part", "n", F.explode("bigrams").alias("bigram"))
    theirs = known.select("license", "template", "size", F.explode("bigrams").alias("bigram"))
    shared = (ours.join(F.broadcast(theirs), "bigram")
              .where(F.col("n").between(F.col("size") * bounds[0], F.col("size") * bounds[1]))
              .groupBy("doc_id", "unit", "part", "n", "license", "template", "size").agg(F.count("*").alias("both")))
    whole = (shared.withColumn("dice", 2 * F.col("both") / (F.col("n") + F.col("size"))).where(F.col("dice") >= threshold)
             .groupBy("doc_id", "unit", "part").agg(F.max(F.struct("dice", (-F.col("template")).alias("order"), "license")).alias("best"))
             .select("doc_id", "unit", "part", "best.license", (-F.col("best.order")).alias("template"), "best.dice",
                     F.lit(None).cast("int").alias("line"), F.lit(None).cast("int").alias("paragraph")))
    # A passage within a part of the same licence is that part's notice.
    found = whole.union(_passages(texts.select("doc_id", "text"), notices, threshold)).groupBy("doc_id", "license").agg(
        F.collect_list(F.struct("unit", "part", "template", "dice", "line", "paragraph")).alias("all"))
    return found.select("doc_id", "license", F.explode(F.filter("all", lambda p: (p["unit"] != "passage") | ~F.exists("all", lambda o: F.coalesce(
        (o["unit"] == "text") | (o["unit"] == "line") & (o["part"] == p["line"])
        | (o["unit"] == "paragraph") & (o["part"] == p["paragraph"]), F.lit(False))))).alias("p")).select(
        "doc_id", "p.unit", "p.part", "license", "p.template", "p.dice")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"), license_templates(spark))
