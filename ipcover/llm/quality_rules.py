"""Quality rules learned from labelled documents, applied as Spark expressions.

Every document is measured: words, symbols, repeated lines and the like.  From
the measures of labelled documents a decision list is learned by sequential
covering.  Each rule is a conjunction of thresholds that is grown on two
thirds of the rows, condition by condition, until it covers poor documents
only, and pruned on the remaining third.  The rows it covers are then set
aside and the next rule is grown.  The list is read in order: the first rule
that fits a document rejects it, and a document that fits none is kept.

A rule reads like ``symbol_share > 0.31 and capital_share > 0.2``, so people can
check it, and applying the list needs one conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.llm.rows import packed, unpacked

# Labelled documents that rules are learned from at most, drawn by a hash of the id.
LABELLED_ROWS = 20_000

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_exclamations",
)

# What rules may test, from the measures.  Shares that neither a text's length nor its
# language moves much, unlike the mean word length or the number of different words.
FEATURES = {
    "symbol_share": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclamation_share": ("n_exclamations", "n_words"),
}

# Thresholds tried per feature and condition.
THRESHOLDS = 64
MAX_CONDITIONS = 4
MAX_RULES = 16

# A rule must be right about this share of the rows it covers, and cover so many.
LEAST_PRECISION = 0.95
LEAST_COVERED = 5


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``<=`` when not ``above``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def holds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value, threshold = feature(self.feature), F.lit(self.threshold)
        return value > threshold if self.above else value <= threshold


Rule = tuple[Condition, ...]


def repeated_words(words: Sequence[bytes]) -> int:
    """Number of words inside three-word runs that occur twice or more."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(ids) < 4 or len(numbers) == len(ids):
        return 0
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, runs, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    starts = counts[runs] > 1
    inside = np.zeros(len(ids), dtype=bool)
    for offset in range(3):
        inside[offset : offset + len(starts)] |= starts
    return int(inside.sum())


def measures(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all zero for a null or empty one.

    Words are runs of anything but ASCII white space, compared as written.  A
    repeated line is one with a word that equals an earlier line; lines end at
    line feeds only.
    """
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, SPACES))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, CAPITALS)),
        data.count(b"!"),
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``MEASURES`` of every row's whole ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(text.as_py()) for text in batch.column(1)], dtype=np.int64)
            columns = found.reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in columns)], names=["doc_id", *MEASURES]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


def feature(name: str) -> Column:
    """A feature of a measured document, 0 where there is nothing to divide by."""
    part, whole = (F.col(c).cast("double") for c in FEATURES[name])
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _grow(features: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Conditions that leave poor rows only, each the one that gains most information."""
    rule: list[Condition] = []
    inside = np.ones(len(poor), dtype=bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~poor).any():
        before = np.log2(poor[inside].mean())
        best, gain = None, 0.0
        for name, values in features.items():
            own, bad = values[inside], poor[inside]
            for threshold in np.unique(np.quantile(own, np.linspace(0, 1, THRESHOLDS + 1)[1:-1], method="lower")):
                high = own > threshold
                for above, covered in ((True, high), (False, ~high)):
                    hits = int((covered & bad).sum())
                    if hits:
                        worth = hits * (np.log2(hits / covered.sum()) - before)
                        if worth > gain + 1e-9:
                            # Halfway to the next value, to leave room on both sides.
                            middle = (threshold + own[high].min()) / 2 if high.any() else threshold
                            best, gain = Condition(name, above, float(middle)), worth
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(features)
    return tuple(rule)


def _covered(rule: Rule, features: dict[str, np.ndarray], rows: int) -> np.ndarray:
    inside = np.ones(rows, dtype=bool)
    for condition in rule:
        inside &= condition.holds(features)
    return inside


def _prune(rule: Rule, features: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """The shortest beginning of the rule that is worth most on rows it was not grown on."""

    def worth(part: Rule) -> float:
        inside = _covered(part, features, len(poor))
        right, wrong = int((inside & poor).sum()), int((inside & ~poor).sum())
        return (right - wrong) / (right + wrong) if right + wrong else -1.0

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def decision_list(features: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """Rules that reject poor rows, in the order in which they are to be read.

    Two thirds of the rows, by position, grow the rules and one third prunes
    them.  A rule that is wrong too often on the rows left ends the list.
    """
    rules: list[Rule] = []
    growing = np.arange(len(poor)) % 3 != 2
    left = np.ones(len(poor), dtype=bool)
    while len(rules) < MAX_RULES and (left & growing & poor).any():
        grow, prune = left & growing, left & ~growing
        rule = _prune(
            _grow({k: v[grow] for k, v in features.items()}, poor[grow]),
            {k: v[prune] for k, v in features.items()},
            poor[prune],
        )
        covered = left & _covered(rule, features, len(poor))
        if not rule or covered.sum() < LEAST_COVERED or poor[covered].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def learn(measured: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Rules learned from measured documents and ``labels`` (``doc_id``, ``label``: 0 poor, 1 good).

    Uses up to ``most_rows`` labelled documents, drawn by a hash of the id.
    Null labels are left out; without poor or without good documents there is
    nothing to tell apart, and the list is empty.
    """
    known = labels.where("doc_id is not null and label is not null").select(F.col("doc_id").alias("_id"), "label")
    # Names of the measures and features are this module's own, and so can't clash.
    rows = (
        measured.join(known, F.col("doc_id") == F.col("_id"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(most_rows)
        .select("label", *(feature(name).alias(name) for name in FEATURES))
        .toPandas()
    )
    poor = (rows["label"] == 0).to_numpy()
    if poor.all() or not poor.any():
        return []
    return decision_list({name: rows[name].to_numpy() for name in FEATURES}, poor)


def judge(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All columns of ``measured``, ``rule`` (the first that fits, as text, else null) and ``keep``."""
    fits = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = F.lit(True)
        for part in rule:
            condition = condition & part.column()
        fits = F.when(condition, " and ".join(map(str, rule))).otherwise(fits)
    judged = measured.select(packed(measured, ["rule", "keep"]), fits.alias("_fits"))
    return unpacked(judged, F.col("_fits").alias("rule"), F.col("_fits").isNull().alias("keep"))
