"""From raw documents to packed training sequences, in five stages that each write their result.

A stage takes the session, the documents that the stage before it kept and the
folder of source tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.exact_duplicates import exact_duplicates
from starload.llm.language import UNKNOWN, identify_languages, learn_languages
from starload.llm.near_duplicates import near_duplicate_components
from starload.llm.packing import pack_documents
from starload.llm.quality import learn_quality, score_quality
from starload.sources.storage import scratch_folder

LEAST_CERTAIN = 0.3  # documents in which no language stands out go; short texts of shared words stay
LEAST_QUALITY = 0.5  # documents that are less likely to be of good quality go


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without letters, in no clear language or in one that no document is marked with go."""
    found = identify_languages(docs, learn_languages(docs), tuple(docs.columns))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN) & (F.col("fit") > 0)).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, takes to be of good quality."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(docs, learn_quality(docs, labels), tuple(docs.columns))
    return scored.where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def text_digest(docs: DataFrame) -> Column:
    """SHA-256 of each text; NULL counts as empty."""
    return F.sha2(F.coalesce(docs["text"], F.lit("")), 256)


def select_listed(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """The documents that ``listed`` names by ``doc_id`` and ``text_sha256`` (``left_semi``), or all others (``left_anti``).

    Other texts with the same id aren't meant.
    """
    names = listed.select(F.col("doc_id").alias("listed_id"), F.col("text_sha256").alias("listed_text"))
    return docs.join(names, docs["doc_id"].eqNullSafe(names["listed_id"]) & (text_digest(docs) == names["listed_text"]), how)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id, once if its row is repeated."""
    found = exact_duplicates(docs).where("group_size > 1").select("doc_id", "text_sha256", "kept").checkpoint()
    repeated = found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count")
    gone = found.where("not kept").drop("kept").unionByName(repeated)
    once = select_listed(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return select_listed(docs, gone, "left_anti").unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    texts = docs.select("doc_id", "text", text_digest(docs).alias("text_sha256"))
    groups = near_duplicate_components(texts, words=4, distance=4, keep=("text_sha256",))
    return select_listed(docs, groups.where("not (doc_id <=> component_id)"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, a row with the token ids of each piece of a document."""
    return pack_documents(docs, length=4096, keep_ids=True)


STAGES = [
    ("language", keep_identified),
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
