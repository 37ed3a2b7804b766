"""Document fingerprints: bottom-k sketches of shingle hashes.

The k smallest distinct shingle hashes of a text are a uniform sample of its
shingles.  Sketches of parts merge into the sketch of the whole, and two of
them estimate resemblance, containment and the number of distinct shingles.
A fingerprint is written as 16 hexadecimal digits per hash, in rising order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipcover.llm.rows import cut_index
from ipcover.llm.shingles import WORDS_PER_SHINGLE, shingle_hashes
from ipcover.operators.sweep import quantile_cut_points

SKETCH_SIZE = 128


def sketch(text: str | None, k: int = SKETCH_SIZE, words: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """The ``k`` smallest distinct shingle hashes; empty for a text without words."""
    return shingle_hashes(text, words)[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of the union of two shingle sets."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity; two sketches without shingles are alike."""
    union = merge(a, b, k)
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean())


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles, exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[k - 1]) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too (1 if it has none)."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def to_text(a: np.ndarray) -> str:
    return a.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype=">u8").astype(np.uint64)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text with the next one by rising ``doc_id``.

    The last document is followed by the first.  Documents are dealt by id
    range; every range also receives a copy of the document that follows its
    last one, so a window inside the range finds all neighbours and each text
    is shuffled once.  At most one id per range reaches the driver.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt = docs.withColumn("_range", cut_index(F.col("doc_id"), quantile_cut_points(docs, "doc_id", ranges)))
    heads = [
        (row["_range"], row["head"])
        for row in dealt.groupBy("_range").agg(F.min("doc_id").alias("head")).orderBy("_range").collect()
    ]
    following = [(heads[i - 1][0], head) for i, (_, head) in enumerate(heads)]
    guests = spark.createDataFrame(following, "_range int, _head long")
    extra = docs.where(F.col("doc_id").isin([head for _, head in heads])).join(
        F.broadcast(guests), F.col("doc_id") == F.col("_head")
    )
    rows = dealt.select("doc_id", "text", "_range", F.lit(0).alias("_guest")).unionByName(
        extra.select("doc_id", "text", "_range", F.lit(1).alias("_guest"))
    )
    order = Window.partitionBy("_range").orderBy("_guest", "doc_id")
    return (
        rows.select("*", F.lead("text").over(order).alias("next_text"))
        .where("_guest = 0")
        .select("doc_id", "text", F.coalesce("next_text", "text").alias("next_text"))
    )


def fingerprint_texts(docs: DataFrame, k: int = SKETCH_SIZE, words: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, fingerprint`` of every text.

    ``n_shingles`` is the estimated number of distinct shingles.  A null or
    empty text has an empty fingerprint.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [sketch(text.as_py(), k, words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([distinct_shingles(s, k) for s in sketches], pa.float64()),
                    pa.array([to_text(s) for s in sketches], pa.string()),
                ],
                names=["doc_id", "n_shingles", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles double, fingerprint string")


def compare_with_edit(docs: DataFrame, k: int = SKETCH_SIZE, words: int = WORDS_PER_SHINGLE) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness.

    The edit replaces the last quarter of the text by as much of the start of
    the next document, so ``near_edited`` shows how the fingerprint follows a
    partial rewrite and ``near_next`` how it tells documents apart.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, n_shingles double, contained_in_edited double"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in document order, so a next text is mostly the one that
        # the following row brings again; its sketch is kept for that row.
        upcoming: tuple[str, np.ndarray] = ("", sketch("", k, words))
        for batch in batches:
            rows = []
            ids, texts, nexts = (batch.column(c) for c in ("doc_id", "text", "next_text"))
            for doc_id, text, following in zip(ids, texts, nexts):
                text, following = text.as_py(), following.as_py()
                own = upcoming[1] if upcoming[0] == text else sketch(text, k, words)
                upcoming = (following, sketch(following, k, words))
                quarter = len(text) // 4
                edited = text[: len(text) - quarter] + following[:quarter]
                other = sketch(edited, k, words)
                rows.append(
                    (
                        doc_id.as_py(),
                        len(text),
                        hashlib.sha256(edited.encode("utf-8")).hexdigest(),
                        to_text(own),
                        to_text(other),
                        resemblance(own, other, k),
                        resemblance(own, upcoming[1], k),
                        distinct_shingles(own, k),
                        containment(own, other, k),
                    )
                )
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    return with_next_text(docs).mapInArrow(run, schema)
