"""Jobs that apply the corpus operators to the tables in a folder.

Each takes the session and the folder, reads whole tables and whole texts, and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard.llm.exact_copies import exact_copies, folded, text_bytes
from recordguard.llm.language import identify_languages, learn_languages
from recordguard.llm.licences import find_licences, learn_licences
from recordguard.llm.mixing import mix_sources
from recordguard.llm.near_copies import near_copies
from recordguard.llm.neighbours import nearest_neighbours
from recordguard.llm.packing import pack_documents
from recordguard.llm.passages import shared_passages
from recordguard.llm.personal_data import KINDS, find_personal_data
from recordguard.llm.toxicity import learn_toxicity, score_toxicity

BASE_KINDS = KINDS[:4]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The word tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from the two thirds that are not held out."""
    docs = table(spark, folder, "documents")
    prototypes = learn_languages(docs.where(_fold(3) != 1))
    found = identify_languages(docs, prototypes)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "runner_up")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every text, learned from the four fifths of the labels that are not held out."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(_fold(5) != 0))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "matches"
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_sources(table(spark, folder, "documents"))


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which texts are equal but for the case of A-Z, and which document of each group stays."""
    docs = table(spark, folder, "documents")
    digests = docs.select("doc_id", F.sha2(folded(text_bytes("text")), 256).alias("text_sha256"))
    return exact_copies(docs).join(digests, "doc_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_copies(table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of a document in token sequences of 2048, with a checksum of its ids."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_definition())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card, phone and account numbers."""
    found = find_personal_data(table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(k) for k in BASE_KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s.score).alias("scores"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every text, and the family of the surest confirmed one.

    Licences often stand beside a reservation of all rights, so ``proprietary``
    comes last.
    """
    docs = table(spark, folder, "documents")
    found = find_licences(docs, learn_licences(docs))
    confirmed = F.filter("notices", lambda n: n.confirmed)
    best = F.array_max(F.transform(confirmed, lambda n: F.struct(n.family != "proprietary", n.probability, n.family)))
    return found.select("doc_id", best.family.alias("family"), F.size(confirmed).alias("n_confirmed"), "notices")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one; one row per neighbour."""
    found = nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 50 = 0")
    return found.select("query_id", "rank", "vec_id", "score")


def document_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that other documents also have; one row per passage."""
    return shared_passages(table(spark, folder, "documents"))
