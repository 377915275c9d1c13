"""Each operator applied to its whole table in a folder of Parquet tables.

The functions take (spark, tables_dir) and return one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtide.llm import personal_data as pii
from searchtide.llm import (
    language,
    merkle,
    minhash,
    mixing,
    quality_network,
    quality_rules,
    sentence_pieces,
    simhash,
    token_alignment,
    toxicity,
    url_reputation,
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def fold(count: int) -> F.Column:
    """The document's fold of ``count``, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def in_fold(count: int, number: int) -> F.Column:
    return F.coalesce(fold(count) == number, F.lit(False))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data spans of every document, with counts per kind."""
    documents = read(spark, tables_dir, "documents")
    found = pii.with_personal_data(documents.select("doc_id", "text"), pii.train(documents))
    names = F.array(*(F.lit(k) for k in pii.KINDS))
    count = lambda rank: F.size(F.filter("exact", lambda s: s["rank"] == rank)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")
    return found.withColumn("exact", pii.exact_personal_data(F.col("text"))).select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(pii.KINDS)),
        F.sha2(joined(F.col("exact")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def score_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold of labels is held out."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.train(documents, labels.where(~in_fold(3, 1)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return minhash.similar_documents(read(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the source mix takes of every document."""
    return mixing.mix_counts(read(spark, tables_dir, "documents"))


def encoded_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Token count, and digests of ids and decoded text, of every document."""
    return sentence_pieces.encode_texts(documents, model_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("piece_ends", 256).alias("spans_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``encoded_digests`` with the model in the folder named by TOKENIZER_DIR."""
    return encoded_digests(read(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def check_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    documents = read(spark, tables_dir, "documents")
    return quality_rules.check_quality(documents, quality_rules.train(documents, read(spark, tables_dir, "labels")))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and its edited text."""
    return merkle.compare_with_next(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of languages is held out."""
    documents = read(spark, tables_dir, "documents")
    found = language.identify(documents, language.sample_text(documents.where(~in_fold(4, 2))))
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


# Verdict, host and path; a rule covers the host's subdomains.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_reputation.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fold of labels is held out."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    network = quality_network.train(documents, labels.where(~in_fold(5, 0)))
    return quality_network.score_quality(documents, network).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
