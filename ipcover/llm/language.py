"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  The vector of three letters in
a row binds (multiplies) their vectors, each rotated by its place, and a text's
vector bundles (adds) those of all its letter triples.  The prototype of a
language bundles its documents.  A text gets the language whose prototype has
the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ipcover.config import reliable_checkpoint
from ipcover.llm.rows import packed, unpacked
from ipcover.llm.shingles import mix

DIMENSIONS = 1024
UNKNOWN = "und"

# Different texts per language that a prototype is learned from, about.
DOCS_PER_LANGUAGE = 4000

# Most languages to learn.  Each has a prototype in every task.
MOST_LANGUAGES = 2000

# Letter triples whose vectors a worker keeps at a time.
KEPT_TRIPLES = 20_000


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples of a text, as integers, and their counts.

    Case is ignored, whatever is not a letter ends a word, and a triple may
    start or end with a word's edge but not span it.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    known = _letters()[points]
    if not known.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    padded = np.concatenate(([0], np.where(known, points, 0), [0])).astype(np.int64)
    padded = padded[(padded != 0) | np.concatenate(([True], padded[:-1] != 0))]
    padded = padded if padded[-1] == 0 else np.append(padded, 0)
    middle = padded[1:-1] != 0
    triples = ((padded[:-2] << 42) | (padded[1:-1] << 21) | padded[2:])[middle]
    return np.unique(triples, return_counts=True)


def letter_vectors(points: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Random +1/-1 vectors of code points, the same in every process."""
    places = np.arange(dimensions // 64, dtype=np.uint64)
    words = mix(mix(points.astype(np.uint64) + np.uint64(1))[:, None] + places)
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    return (1 - 2 * bits.astype(np.int8)).astype(np.float32)


class TripleVectors:
    """Vectors of letter triples, kept for reuse up to a fixed number."""

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        self.dimensions = dimensions
        self.places: dict[int, int] = {}

        self.vectors = np.empty((KEPT_TRIPLES, dimensions), dtype=np.float32)


    def bundle(self, triples: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the triples' vectors, each as often as it occurs."""
        total = np.zeros(self.dimensions, dtype=np.float32)
        for start in range(0, len(triples), KEPT_TRIPLES):
            part = triples[start : start + KEPT_TRIPLES]
            rows = self._rows(part)
            total += counts[start : start + KEPT_TRIPLES].astype(np.float32) @ self.vectors[rows]
        return total

    def _rows(self, triples: np.ndarray) -> list[int]:
        wanted = triples.tolist()
        new = [t for t in wanted if t not in self.places]
        if len(self.places) + len(new) > KEPT_TRIPLES:
            self.places.clear()
            new = wanted
        if new:
            codes = np.array(new, dtype=np.int64)
            bound = np.roll(letter_vectors(codes >> 42, self.dimensions), 2, axis=1)
            bound *= np.roll(letter_vectors((codes >> 21) & 0x1FFFFF, self.dimensions), 1, axis=1)
            bound *= letter_vectors(codes & 0x1FFFFF, self.dimensions)
            first = len(self.places)
            self.vectors[first : first + len(new)] = bound
            self.places.update(zip(new, range(first, first + len(new))))
        return [self.places[t] for t in wanted]


def learn_prototypes(
    labelled: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    dimensions: int = DIMENSIONS,
) -> dict[str, np.ndarray]:
    """Unit prototype vector per language from ``text`` and ``lang``.

    Rows with a null in either are ignored.  A language with more than
    ``docs_per_language`` different texts is learned from about that many, picked
    by a hash of the text, and repeated texts count once.  Each task adds its
    documents up, so one vector per task and language is shuffled and one per
    language reaches the driver.  More than ``MOST_LANGUAGES`` different labels
    are an error: such a column holds something else than languages.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = reliable_checkpoint(labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("_texts")))
    if sizes.count() > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different languages in the labels")
    share = F.lit(float(docs_per_language)) / F.col("_texts")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30) < share
    # One row per language, MOST_LANGUAGES at most.
    sizes = F.broadcast(sizes.withColumnRenamed("lang", "_lang"))
    sample = labelled.join(sizes, F.col("lang") == F.col("_lang")).where(drawn).select("text", "lang").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, totals = TripleVectors(dimensions), {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                bundled = vectors.bundle(*letter_triples(text.as_py()))
                length = np.linalg.norm(bundled)
                if length:
                    total = totals.setdefault(lang.as_py(), np.zeros(dimensions))
                    total += bundled / length
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * dimensions),
                    pa.array(np.arange(dimensions, dtype=np.int32)),
                    pa.array(total),
                ],
                names=["lang", "place", "value"],
            )

    summed = (
        sample.mapInArrow(run, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
    )
    prototypes = {}
    for row in summed.collect():
        vector = np.array([part["value"] for part in row["vector"]])
        prototypes[row["lang"]] = vector / np.linalg.norm(vector)
    return dict(sorted(prototypes.items()))


def predict_language(df: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with the chosen prototype (0 to 1).

    Texts that are null or without a letter get ``und`` and score 0, as does
    every text when nothing was learned.  Of equal cosines the first language
    by name wins.  Earlier columns of these two names are replaced.
    """
    languages = list(prototypes)
    matrix = np.stack([prototypes[k] for k in languages]) if languages else np.empty((0, DIMENSIONS))
    matrix = matrix.astype(np.float32)
    row = df.select(packed(df, ["lang_pred", "score"]), F.col(f"`{text}`").alias("_text"))
    schema = StructType([*row.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TripleVectors(matrix.shape[1])
        for batch in batches:
            names, scores = [], []
            for value in batch.column("_text"):
                triples, counts = letter_triples(value.as_py() or "")
                bundled = vectors.bundle(triples, counts)
                length = np.linalg.norm(bundled)
                if not length or not languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = matrix @ (bundled / length)
                best = int(cosines.argmax())
                names.append(languages[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return unpacked(row.mapInArrow(run, schema), "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
