"""The text operators applied to a folder's tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.common import fold_of, read_documents
from stormlake.llm.language_id import fit_languages, language_of
from stormlake.llm.lexical_search import search
from stormlake.llm.lm_scoring import score_texts
from stormlake.llm.packing import pack
from stormlake.llm.piece_sampling import lossless, sample_pieces
from stormlake.llm.quality_model import fit_quality, quality_score
from stormlake.llm.quality_rules import fit_rules, judge
from stormlake.llm.secret_scan import KINDS, fit_formats, secret_spans
from stormlake.llm.simhash_dedup import near_duplicates
from stormlake.llm.web_archive import archive_pages
from stormlake.session import scratch_path

#: A document is predicted to be good from this score on.
GOOD_FROM = 0.3


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a byte model that learns from nine tenths of them."""
    docs = read_documents(spark, folder).withColumn("learn", fold_of(F.col("doc_id"), 10) != 0)
    scores = score_texts(docs, "learn")
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    pieces = pack(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, by fixed patterns and by learned formats."""
    docs = read_documents(spark, folder)
    found = docs.select("doc_id", secret_spans(F.col("text"), fit_formats(docs)).alias("spans"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near duplicates."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document into vocabulary pieces, and whether it decodes to the same text."""
    found = sample_pieces(read_documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"), "ids", lossless(F.col("text"), F.col("decoded")).alias("lossless"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    docs = read_documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), 5) == 0
    trees = fit_quality(docs.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether learned and fixed quality rules keep it."""
    docs = read_documents(spark, folder)
    rules = fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge(docs.select("doc_id", "text"), rules, "verdict").select("doc_id", *(F.col(f"verdict.{f}").alias(f) for f in fields))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives through their index: size and digest of its payload, and what it refers to."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").where("page_id is not null").select("page_id", "url", "html")
    found = archive_pages(pages, scratch_path(spark, "web-archive")).fetch(pages)
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    return found.select("page_id", size, F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=50)
