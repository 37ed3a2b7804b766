"""Corpus jobs over a folder of tables, each taking a session and the folder.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, label).
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcover.llm import (
    fingerprints,
    language,
    line_dedup,
    manifest,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    segmentation,
    sharding,
    url_filter,
    vectors,
    whitening,
)
from ipcover.llm.rows import saved

# Host, path and verdict of the URL rules: allow and block by site and language section.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

SHARDS = 8

# One document in so many is altered before it is checked against the manifest.
ALTERED_SHARE = 5

# Documents with fewer words, or with a larger share of repeated words, are
# dropped whatever the learned rules say.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Whitened components per vector.
COMPONENTS = 8

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of a copy whose last quarter is replaced."""
    return fingerprints.compare_with_edit(table(spark, tables_dir, "documents"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def piece_model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def sampled_segmentations(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Distinct random segmentations of every document into vocabulary pieces."""
    return segmentation.encode_samples(table(spark, tables_dir, "documents"), model_file or piece_model_file())


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat an earlier document or itself."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of nearly equal embeddings with the same label."""
    return vectors.link_vectors(table(spark, tables_dir, "embeddings"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = language.held_out(F.col("doc_id"))
    prototypes = language.learn_prototypes(docs.where(~held_out))
    predicted = language.predict_language(docs.select("doc_id", "text"), prototypes)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents").select("doc_id", "text"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and draw of every document for the target mixture."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing.sampling_plan(docs).drop("text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, spans and a digest of the pattern spans."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    patterns = F.filter("spans", lambda s: s["kind"] < len(personal_data.PATTERNS))

    def count(kind: int, name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *(count(i, name) for i, name in enumerate(personal_data.PATTERNS)),
        F.sha2(personal_data.span_list(patterns), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against copies of which some have lost their capitals."""
    docs = table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED_SHARE == 0
    leaf = manifest.record_digest(*fields, F.col("text"))
    claim = F.when(altered, manifest.record_digest(*fields, lowered)).otherwise(F.col("leaf"))
    rows = docs.withColumn("leaf", leaf).select("doc_id", "source", "leaf", claim.alias("claim"))
    return manifest.prove_rows(rows, "source", "doc_id", "leaf", "claim")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line statistics of every document and whether the learned quality rules keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    measured = saved(quality_rules.measure(docs), "quality-statistics")
    rules = quality_rules.learn(measured, labels)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return quality_rules.judge(measured, rules).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("keep")).alias("kept"),
        "rule",
    )


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First whitened components of every embedding, on a grid of whole numbers."""
    vectors_on_grid = (
        table(spark, tables_dir, "embeddings")
        .where(whitening.is_finite("embedding"))
        .select(
            "vec_id",
            F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000).alias("grid"),
        )
    )
    fit = whitening.fit(vectors_on_grid, "grid")
    white = saved(whitening.whiten(vectors_on_grid, "grid", fit, COMPONENTS), "whitened")
    error = whitening.identity_error(white)
    sums = F.lit(fit.sums).cast("array<decimal(38,0)>") if fit.count else F.array().cast("array<decimal(38,0)>")
    away = F.zip_with("grid", sums, lambda x, s: (F.lit(fit.count) * x - s.cast("long")))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return white.select(
        "vec_id",
        F.lit(fit.count).cast("long").alias("n"),
        deviation.alias("deviation"),
        F.posexplode("whitened").alias("_place", "value"),
    ).select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(fit.explained[:COMPONENTS]).cast("array<double>"), F.col("_place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
