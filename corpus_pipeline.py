"""The corpus pipeline: from raw documents to sampled training pieces.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  ``run`` writes every stage's
result as Parquet under the shared checkpoint folder and reads it back for the
next one, so a lost executor costs no more than the stage it was working on.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipcover.config import fresh_dir
from ipcover.llm import jobs, language, line_dedup, mixing, near_duplicates, segmentation

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing ``lang`` is filled in.

    Without any labelled document to learn from, all texts with letters stay as they are.
    """
    prototypes = language.learn_prototypes(docs.where(~language.held_out(F.col("doc_id"))))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    known = language.predict_language(docs, prototypes).where(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that repeat earlier text; documents with nothing else go."""
    cut = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(COLUMNS)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    return mixing.sampling_plan(docs).where("sampled").select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Distinct sampled segmentations of every document into vocabulary pieces."""
    return segmentation.encode_samples(docs, jobs.piece_model_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", sample_mixture),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
