"""From raw documents to packed token sequences, in five stages.

Each stage takes what the one before it kept, written as a table in between. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard.llm.exact_copies import exact_copies
from recordguard.llm.language import UNKNOWN, identify_languages, learn_languages
from recordguard.llm.mixing import mix_sources
from recordguard.llm.near_copies import near_copies
from recordguard.llm.packing import pack_documents
from recordguard.llm.queries import tokenizer_definition
from recordguard.llm.tables import Scratch

LEAST_COSINE = 0.05  # below it a text resembles no language at all


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that resemble no language."""
    keys = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    named = identify_languages(docs.select("*", *[F.col(f"`{c}`").alias(k) for c, k in keys.items()]), learn_languages(docs), carry=tuple(keys.values()))
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_COSINE)).select(*[F.col(k).alias(c) for c, k in keys.items()])


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return docs.join(exact_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts that share at least 80 % of their five-word shingles."""
    return docs.join(near_copies(docs, size=5).where("kept").select("doc_id"), "doc_id", "left_semi")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights; a repeated document has several rows."""
    times = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy"))
    return docs.join(times.select("doc_id"), "doc_id").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per piece of a token sequence, with its ids."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch = Scratch(docs, "corpus")
    for name, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
