"""Master data views: attributes of an object beside its texts in each language.

A view is a specification: the columns to keep, and for every text column the
type of coded object that it names and the column that holds the object's key.
Texts are joined once as a map by language, before rows are repeated per language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import maybe_broadcast

LANGUAGES = ("E", "D")


@dataclass(frozen=True)
class EntityView:
    """``columns`` of the rows, and ``texts``: new column -> (object type, column with the object's key)."""

    columns: tuple[str, ...]
    texts: dict[str, tuple[str, str]] = field(default_factory=dict)


def coded_texts(objects: DataFrame, object_type: str) -> DataFrame:
    """``object_key`` and ``texts``: the object's trimmed texts by language; blank ones are missing."""
    of_type = objects.where(F.col("object_type") == object_type).dropDuplicates(["object_key"])
    trimmed = F.transform("texts", lambda t: F.struct(t["langu"], F.trim(t["descript"]).alias("text")))
    filled = F.filter(trimmed, lambda t: t["langu"].isNotNull() & (t["text"] != ""))
    first = F.array_distinct(F.transform(filled, lambda t: t["langu"]))
    by_language = F.transform(first, lambda lang: F.struct(lang, F.array_min(F.transform(
        F.filter(filled, lambda t: t["langu"] == lang), lambda t: t["text"]))))
    return of_type.select("object_key", F.map_from_entries(by_language).alias("texts"))


def text_in(texts: str | Column, language: str | Column) -> Column:
    """The text in one language, NULL if missing; another language never stands in."""
    return F.try_element_at(F.col(texts) if isinstance(texts, str) else texts,
                            F.col(language) if isinstance(language, str) else language)


def with_texts(rows: DataFrame, objects: DataFrame, object_type: str, key: str, name: str) -> DataFrame:
    """Add the texts by language of the object that column ``key`` names, as map ``name``."""
    texts = coded_texts(objects, object_type).select(F.col("object_key").alias("__key"), F.col("texts").alias(name))
    return rows.join(maybe_broadcast(texts), F.col(key) == F.col("__key"), "left").drop("__key")


def entity_view(rows: DataFrame, objects: DataFrame, view: EntityView, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """One row per row and language ``langu``, with the view's columns and texts."""
    for name, (object_type, key) in view.texts.items():
        rows = with_texts(rows, objects, object_type, key, f"__{name}")
    per_language = rows.withColumn("langu", F.explode(F.array(*[F.lit(lang) for lang in languages])))
    return per_language.select(*view.columns, "langu", *[text_in(f"__{name}", "langu").alias(name) for name in view.texts])
