"""A training corpus from raw documents: five stages, each written before the next one reads it.

``STAGES`` lists them in order.  A stage takes the session, the documents that
its predecessor kept and the folder of tables, and returns documents with the
same columns; the last one returns encoded documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.leaks import find_leaks
from strata.llm.near_copies import near_copy_groups
from strata.llm.pieces import encode_texts, load_vocabulary
from strata.llm.private_data import mask_private_data
from strata.llm.toxicity import scored_documents
from strata.llm.work import stored
from strata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under 0.3."""
    scores = scored_documents(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where("score >= 0.3").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 80 % of their five-word runs in common."""
    copies = near_copy_groups(docs).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_identities(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_private_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, which give the text back."""
    return encode_texts(docs, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_first_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_identities),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
