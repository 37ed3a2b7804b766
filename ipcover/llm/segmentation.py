"""Sampled SentencePiece segmentations without replacement, and their decoding.

All ways to cut a text into vocabulary pieces form a lattice.  A perturbed
best-first search finds the ``k`` segmentations with the largest log
probability plus Gumbel noise, which is a sample without replacement.  The
noise is drawn from the top down: a set of segmentations with a common start
gets the largest value of its members, so the search only ever opens the best
set, and each draw costs one walk over the text.

Pieces never reach across the start of a word, so the lattice of a text is a
chain of word lattices.  These are built once per distinct word of a block of
texts, for all words together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcover.llm.shingles import mix

SPACE = "▁"
# Stands for a literal U+2581 of the text: no valid text holds a lone surrogate.
LITERAL_SPACE = "\ud800"

DRAWS = 2

# Characters of the texts whose word lattices are held at a time.  The more
# texts share a block, the fewer words are built twice.
BLOCK_CHARS = 1 << 20

# Steps of a segmentation whose alternatives are drawn one by one.
OPEN_STEPS = 128

# Bits of a hash that tell whether any piece may start that way.
PREFIX_BITS = 22

_WORDS = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Pieces of a SentencePiece model with byte fallback, as arrays sorted by hash."""

    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    prefixes: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    # The bytes of all pieces in a row, and where those of each piece start.
    piece_text: np.ndarray
    piece_starts: np.ndarray


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _prefix_hashes(text: str) -> list[int]:
    """Hashes of the text's first character, first two characters and so on."""
    value, out = 0, []
    for code in _codes(text).tolist():
        value = (value * int(_HASH_BASE) + code + 1) % (1 << 64)
        out.append(value)
    return out


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model of ranked merges.

    Such a file stores ranks (score 0, -1, -2, ...), not probabilities, so a
    piece of rank r gets the probability of a Zipf distribution, in proportion
    to 1 / (r + 1).  Fallback bytes count as rarer than any piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_ids = np.zeros(256, dtype=np.int32)
    prefixes = np.zeros(1 << PREFIX_BITS, dtype=bool)
    piece_bytes, entries = [b""] * size, []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            piece_bytes[i] = bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i)):
            if regex.search(f"[^{SPACE}]{SPACE}", piece):
                raise ValueError(f"piece {i} reaches across the start of a word")
            piece_bytes[i] = piece.replace(SPACE, " ").encode("utf-8")
            starts = _prefix_hashes(piece)
            prefixes[[h >> (64 - PREFIX_BITS) for h in starts]] = True
            entries.append((starts[-1], i, -model.get_score(i), len(piece)))
    hashes, *columns = zip(*sorted(entries))
    ids, ranks, lengths = map(np.array, columns)
    norm = np.log((1 / (ranks + 1)).sum())
    return Vocabulary(
        np.array(hashes, dtype=np.uint64),
        ids.astype(np.int32),
        -np.log(ranks + 1) - norm,
        int(lengths.max()),
        prefixes,
        byte_ids,
        float(-np.log(len(ids) + 1) - norm),
        np.frombuffer(b"".join(piece_bytes), dtype=np.uint8),
        np.cumsum([0, *map(len, piece_bytes)]),
    )


def _fallback(code: int) -> bytes:
    return (SPACE if code == ord(LITERAL_SPACE) else chr(code)).encode("utf-8")


def _split_words(text: str) -> list[str]:
    """The words of a text, each without the one space mark that starts it."""
    text = text.replace(SPACE, LITERAL_SPACE)
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    return [word[1:] for word in _WORDS.findall(SPACE + text.replace(" ", SPACE))]


class Lattices:
    """Lattices of many words at once.

    Word ``w`` owns the positions ``first[w]`` .. ``last[w]``.  Edges are sorted
    by the position they start at; ``chance`` is an edge's probability among
    those of its position, given the piece scores of all ways to the word's end,
    and ``upto`` the position plus the running sum of these.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary) -> None:
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.last = np.cumsum(lengths + 1) - 1
        self.first = self.last - lengths
        size = int(self.last[-1]) + 1 if words else 0
        codes = _codes("\0".join(words) + "\0")
        left = np.repeat(self.last, lengths + 1) - np.arange(size)

        starts, steps, pieces, scores = [], [], [], []
        at = np.flatnonzero(left > 0)
        hashed = np.zeros(len(at), dtype=np.uint64)
        for length in range(1, vocabulary.longest + 1):
            inside = left[at] >= length
            at, hashed = at[inside], hashed[inside]
            hashed = hashed * _HASH_BASE + codes[at + length - 1] + np.uint64(1)
            everywhere = at
            open_ = vocabulary.prefixes[hashed >> np.uint64(64 - PREFIX_BITS)]
            at, hashed = at[open_], hashed[open_]
            found = np.minimum(np.searchsorted(vocabulary.hashes, hashed), len(vocabulary.hashes) - 1)
            known = vocabulary.hashes[found] == hashed
            starts.append(at[known])
            pieces.append(vocabulary.ids[found[known]])
            scores.append(vocabulary.scores[found[known]])
            if length == 1:
                # A character outside the vocabulary is spelt in bytes; its
                # piece is stored as a negative code point.
                spelt = np.ones(size, dtype=bool)
                spelt[at[known]] = False
                foreign = everywhere[spelt[everywhere]]
                other = codes[foreign].astype(np.int64)
                width = 1 + (other > 0x7F) + (other > 0x7FF) + (other > 0xFFFF)
                starts.append(foreign)
                pieces.append((-1 - other).astype(np.int32))
                scores.append(width * vocabulary.byte_score)
                steps.append(np.ones(len(everywhere), dtype=np.int64))
            else:
                steps.append(np.full(len(starts[-1]), length))
        # Of one position's edges the longest comes first, being the likeliest.
        start = np.concatenate(starts[::-1])
        order = np.argsort(start, kind="stable")
        start = start[order]
        self.end = start + np.concatenate(steps[::-1])[order]
        self.piece = np.concatenate(pieces[::-1])[order]
        score = np.concatenate(scores[::-1])[order]
        counts = np.bincount(start, minlength=size)
        self.edges_from = np.concatenate(([0], np.cumsum(counts)))

        # Log weight of all ways from a position to its word's end, by distance.
        ahead = np.zeros(size)
        longest = int(left.max(initial=0))
        # Small integers sort fastest.
        distance = left[start].astype(np.uint16 if longest < 1 << 16 else np.int64)
        by_left = np.argsort(distance, kind="stable")
        bounds = np.searchsorted(distance[by_left], np.arange(1, longest + 2))
        for low, high in zip(bounds[:-1], bounds[1:]):
            edges = by_left[low:high]
            at = start[edges]
            heads = np.flatnonzero(np.diff(at, prepend=-1))
            ways = score[edges] + ahead[self.end[edges]]
            ahead[at[heads]] = np.logaddexp.reduceat(ways, heads) if len(heads) else ways
        self.log_chance = np.minimum(score + ahead[self.end] - ahead[start], 0.0)
        self.chance = np.exp(self.log_chance)
        running = np.cumsum(self.chance)
        heads = self.edges_from[start]
        self.upto = start + (running - (running - self.chance)[heads])
        # Rounding must not leave a gap below the next position.
        used = np.flatnonzero(counts)
        self.upto[self.edges_from[used + 1] - 1] = used + 1
        self.alone = counts[start] == 1


def _uniform(keys: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    """Uniform numbers in (0, 1) that depend on the keys and places alone."""
    bits = mix(keys ^ mix(np.asarray(places).astype(np.uint64)))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def _walk(
    lattices: Lattices, at: np.ndarray, last: np.ndarray, keys: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """One random way to the end of each word: its edges in text order, and each edge's word."""
    edges, owners = [], []
    words, origin = np.arange(len(at)), at
    while len(words):
        drawn = _uniform(keys[words], places[words] + at - origin[words])
        edge, drawn = lattices.edges_from[at], at + drawn
        late = np.flatnonzero(lattices.upto[edge] <= drawn)
        while len(late):
            edge[late] += 1
            late = late[lattices.upto[edge[late]] <= drawn[late]]
        edges.append(edge)
        owners.append(words)
        at = lattices.end[edge]
        going = at < last[words]
        words, at = words[going], at[going]
    if not edges:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(edges)[order], owner[order]


def _capped_gumbel(log_mass: np.ndarray, cap: float, uniform: np.ndarray) -> np.ndarray:
    """Largest perturbed value of sets of the given log mass, knowing it is below ``cap``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-cap, np.log(-np.log(uniform)) - log_mass)


class Path:
    """One drawn segmentation and the sets of others that leave it at each step.

    Sets that leave it after the first ``OPEN_STEPS`` steps hold next to no
    probability.  They count as one set, which is only divided if it wins.
    """

    def __init__(self, lattices: Lattices, edges: np.ndarray, words: np.ndarray, value: float, branch: int, key: np.uint64) -> None:
        self.edges, self.words, self.key = edges, words, key
        self.log_probability = float(lattices.log_chance[edges].sum())
        self.taken: dict[int, list[int]] = {}
        self.opened = min(len(edges), max(OPEN_STEPS, branch + 1))
        self.before, masses = self._sets(lattices, self.opened)
        # Up to the branch these sets belong to the path this one left.
        masses[: branch + 1] = -np.inf
        self.best = _capped_gumbel(masses, value, _uniform(key, np.arange(self.opened)))
        self.rest = -np.inf
        if self.opened < len(edges):
            ahead = float(lattices.log_chance[edges[: self.opened]].sum())
            same = np.exp(self.log_probability - ahead)
            self.rest = float(_capped_gumbel(np.float64(ahead + np.log1p(-same)) if same < 1 else np.float64(-np.inf), value, _uniform(key, 1 << 50)))

    def _sets(self, lattices: Lattices, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of the path up to each step and of the set that leaves it there."""
        edges = self.edges[:steps]
        chances = lattices.log_chance[edges]
        before = np.cumsum(chances) - chances
        with np.errstate(divide="ignore"):
            others = np.where(lattices.alone[edges], -np.inf, np.log(-np.expm1(np.minimum(chances, -1e-300))))
        return before, before + others

    def top(self) -> float:
        """Largest perturbed value among all sets."""
        return max(float(self.best.max(initial=-np.inf)), self.rest)

    def top_step(self, lattices: Lattices) -> int:
        """Step of the set with the largest value, dividing the last one if need be."""
        if self.rest > self.best.max(initial=-np.inf):
            self.before, masses = self._sets(lattices, len(self.edges))
            masses = masses[self.opened :]
            weights = np.cumsum(np.exp(masses - masses.max()))
            winner = int(np.searchsorted(weights, _uniform(self.key, 1 << 51) * weights[-1]))
            values = _capped_gumbel(masses, self.rest, _uniform(self.key, np.arange(self.opened, len(self.edges))))
            values[winner] = self.rest
            self.best, self.rest = np.concatenate([self.best, values]), -np.inf
        return int(self.best.argmax())

    def leave(self, lattices: Lattices, step: int) -> int:
        """Draw an edge not taken yet at ``step`` and set the value of those still left."""
        taken = self.taken.setdefault(step, [int(self.edges[step])])
        start = int(np.searchsorted(lattices.edges_from, self.edges[step], side="right")) - 1
        free = np.setdiff1d(np.arange(lattices.edges_from[start], lattices.edges_from[start + 1]), taken)
        chances = lattices.chance[free]
        noise = _uniform(self.key, np.array([len(taken) + 1, len(taken) + 2]) << 40 | step)
        pick = min(int(np.searchsorted(np.cumsum(chances), noise[0] * chances.sum())), len(free) - 1)
        taken.append(int(free[pick]))
        rest = np.delete(chances, pick).sum()
        value = float(self.best[step])
        with np.errstate(divide="ignore"):
            self.best[step] = _capped_gumbel(self.before[step] + np.log(rest), value, noise[1])
        return taken[-1]


def sample_segmentations(
    texts: list[str], keys: list[int], vocabulary: Vocabulary, draws: int = DRAWS
) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``draws`` distinct segmentations per text: ids, log probability, log inclusion probability.

    Draws come in falling order of perturbed value.  The inclusion probability
    of a segmentation is that of exceeding the best value left out.
    """
    index: dict[str, int] = defaultdict(count().__next__)
    words = [np.array([index[w] for w in _split_words(text)], dtype=np.int64) for text in texts]
    if not index:
        return [[(np.empty(0, np.int32), 0.0, 0.0)] for _ in texts]
    lattices = Lattices([SPACE + word for word in index], vocabulary)
    seeds = mix(np.array(keys, dtype=np.int64).view(np.uint64) + np.uint64(1))
    offsets = [np.cumsum(lattices.last[w] - lattices.first[w]) for w in words]
    paths: list[list[Path]] = [[] for _ in texts]

    for draw in range(draws):
        pending, at, last, places, counts = [], [], [], [], []
        for doc, ids in enumerate(words):
            if draw == 0:
                value = float(-np.log(-np.log(_uniform(seeds[doc], 0))))
                head, head_words, word, start = np.empty(0, np.int64), np.empty(0, np.int64), 0, None
            else:
                source = max(paths[doc], key=Path.top, default=None)
                if source is None or source.top() == -np.inf:
                    continue
                step = source.top_step(lattices)
                value = float(source.best[step])
                edge = source.leave(lattices, step)
                word = int(source.words[step])
                head, head_words = np.append(source.edges[:step], edge), source.words[: step + 1]
                start = int(lattices.end[edge])
                if start == lattices.last[ids[word]]:
                    word, start = word + 1, None
            firsts = lattices.first[ids[word:]]
            if start is not None:
                firsts[0] = start
            pending.append((doc, value, head, head_words, word))
            at.append(firsts)
            last.append(lattices.last[ids[word:]])
            places.append(offsets[doc][word:] - (last[-1] - firsts))
            counts.append(len(firsts))
        if not pending:
            break
        keyed = mix(seeds[[p[0] for p in pending]] + np.uint64(draw + 1))
        edges, owners = _walk(
            lattices, np.concatenate(at), np.concatenate(last), np.repeat(keyed, counts), np.concatenate(places)
        )
        bounds = np.cumsum([0, *counts])
        cuts = np.searchsorted(owners, bounds)
        for i, (doc, value, head, head_words, word) in enumerate(pending):
            tail = slice(cuts[i], cuts[i + 1])
            paths[doc].append(
                Path(
                    lattices,
                    np.concatenate([head, edges[tail]]),
                    np.concatenate([head_words, owners[tail] - bounds[i] + word]),
                    value,
                    len(head) - 1,
                    mix(keyed[i : i + 1])[0],
                )
            )

    results = []
    for found in paths:
        left_out = max((p.top() for p in found), default=-np.inf)
        results.append(
            [
                (_piece_ids(lattices.piece[p.edges], vocabulary), p.log_probability, _log_inclusion(p.log_probability - left_out))
                for p in found
            ]
        )
    return results


def _log_inclusion(excess: float) -> float:
    """log(1 - exp(-exp(excess)))."""
    if excess > 5:
        return 0.0
    return excess if excess < -30 else float(np.log(-np.expm1(-np.exp(excess))))


def _piece_ids(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids with fallback characters spelt in byte pieces."""
    spelt = {int(p): _fallback(-1 - int(p)) for p in np.unique(pieces[pieces < 0])}
    widths = np.ones(len(pieces), dtype=np.int64)
    for piece, data in spelt.items():
        widths[pieces == piece] = len(data)
    out = np.repeat(pieces, widths)
    firsts = np.cumsum(widths) - widths
    for piece, data in spelt.items():
        for i, byte in enumerate(data):
            out[firsts[pieces == piece] + i] = vocabulary.byte_ids[byte]
    return out


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that piece ids stand for."""
    starts = vocabulary.piece_starts[ids]
    lengths = vocabulary.piece_starts[ids + 1] - starts
    ends = np.cumsum(lengths)
    places = np.repeat(starts - ends + lengths, lengths)
    places += np.arange(len(places))
    return vocabulary.piece_text[places].tobytes()[1:].decode("utf-8", "replace")


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= BLOCK_CHARS or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, chars = i + 1, 0


def encode_samples(docs: DataFrame, model_file: str, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """``doc_id, draw, ids, log_probability, log_inclusion, restored``: sampled segmentations.

    Each document gets up to ``draws`` distinct segmentations, numbered from 0;
    a short text may have fewer.  They depend on ``doc_id``, ``seed`` and the
    text alone.  ``restored`` tells whether the decoded ids give the text back.
    An empty text has one segmentation without pieces; a null text has one row
    with null ids.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("_key").to_pylist()
            for part in _blocks(texts):
                yield _encoded(batch.column("doc_id")[part], texts[part], keys[part], vocabulary, draws)

    schema = (
        "doc_id long, draw int, ids array<int>, log_probability double, log_inclusion double, restored boolean"
    )
    return docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("_key")).mapInArrow(run, schema)


def _encoded(
    doc_ids: pa.Array, texts: list[str | None], keys: list[int], vocabulary: Vocabulary, draws: int
) -> pa.RecordBatch:
    sampled = sample_segmentations([t or "" for t in texts], keys, vocabulary, draws)
    rows, numbers, ids, chances, inclusions, restored = [], [], [], [], [], []
    for row, (text, found) in enumerate(zip(texts, sampled)):
        if text is None or not text:
            found = [(np.empty(0, np.int32), 0.0, 0.0)]
        for number, (pieces, chance, inclusion) in enumerate(found):
            rows.append(row)
            numbers.append(number)
            ids.append(pieces)
            chances.append(None if text is None else chance)
            inclusions.append(None if text is None else inclusion)
            restored.append(None if text is None else decode(pieces, vocabulary) == text)
    offsets = np.cumsum([0, *map(len, ids)])
    missing = pa.array([texts[row] is None for row in rows])
    lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)), mask=missing
    )
    return pa.RecordBatch.from_arrays(
        [
            doc_ids.take(pa.array(rows)),
            pa.array(numbers, pa.int32()),
            lists,
            pa.array(chances, pa.float64()),
            pa.array(inclusions, pa.float64()),
            pa.array(restored, pa.bool_()),
        ],
        names=["doc_id", "draw", "ids", "log_probability", "log_inclusion", "restored"],
    )
