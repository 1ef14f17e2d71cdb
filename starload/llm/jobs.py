"""The corpus jobs: each applies one operator to whole tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import warc
from starload.llm.exact_duplicates import exact_duplicates
from starload.llm.language import identify_languages, in_fold, learn_languages
from starload.llm.near_duplicates import near_duplicate_components
from starload.llm.packing import pack_documents
from starload.llm.phrases import mine_phrases
from starload.llm.quality import learn_quality, score_quality
from starload.llm.quality_rules import judge_documents, learn_rules
from starload.llm.sentence_pieces import encode_documents
from starload.llm.url_reputation import judge_urls, page_outcomes
from starload.sources.storage import scratch_folder

GOOD_QUALITY = 0.7  # score from which a document is taken to be of good quality

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash of four-word shingles, linked at four or fewer bits."""
    return near_duplicate_components(_table(spark, folder, "documents"), words=4, distance=4)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's url is allowed: by rule, else by its host's share of labelled pages that show bad documents."""
    pages = _table(spark, folder, "pages")
    return judge_urls(pages, page_outcomes(pages, _table(spark, folder, "labels")), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the others are marked as held out."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    return identify_languages(docs, learn_languages(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with a check of both directions."""
    return encode_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels; the others are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    scores = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in training sequences of at most 4096."""
    return pack_documents(_table(spark, folder, "documents"), length=4096)


def repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with exactly its text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch folder and list what the files hold."""
    archive = scratch_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive).drop("payload")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of each language: two to five words found at least 100 times."""
    return mine_phrases(_table(spark, folder, "documents"), least=100, most=2000)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether fixed limits and learned rules keep it."""
    docs = _table(spark, folder, "documents")
    return judge_documents(docs, learn_rules(docs, _table(spark, folder, "labels")))
