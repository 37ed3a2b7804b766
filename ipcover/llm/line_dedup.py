"""Removal of passages that repeat earlier text, by hashes of runs of lines.

A line ends at a line break or after a word with a punctuation mark, so that a
passage pasted into other text still falls into the same lines.

Every line starts a run, the shortest one from there that is long enough to
count as a repetition.  Of every three neighbouring runs the one with the
smallest hash is selected (winnowing), so two places that share enough lines
select the same run there.  Each selected run is joined with the first place
that selected it.  From such a pair the lines of both texts are compared at the
same distance, backwards and forwards, and every stretch that agrees and is long
enough is deleted from the later text.  A deleted line always has an equal one
further ahead that did not overlap it, so the first copy of everything stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.llm.rows import once, packed, saved, unpacked

# Split points that leave every character in its line.
LINE_ENDS = r"(?<=\s)(?:(?<=\n)|(?<=[.,;:!?|]\S{0,3}\s))"
WHITE_SPACE = " \n\r\t"

# Fewest bytes of a repeated run (about 20 words).
LEAST_RUN = 120

# Lines looked at first for the end of a run; only runs of very short lines need more.
NEAR_LINES = 8

# A line's code is 48 bits of hash above 16 bits of length.
LENGTH_BITS = 16
LONGEST = (1 << LENGTH_BITS) - 1

# Bytes of a line whose run is always selected.
LONG_LINE = 64

RUNS = "array<struct<first:int,last:int>>"


def text_lines(text: Column) -> Column:
    """The text cut into lines; joined again they give the text."""
    return F.split(text, LINE_ENDS)


def line_codes(lines: Column) -> Column:
    """Hash and length in bytes (at most ``LONGEST``) of every line, without its outer white space."""

    def code(bare: Column) -> Column:
        length = F.least(F.octet_length(bare), F.lit(LONGEST)).cast("long")
        return F.shiftleft(F.xxhash64(bare), LENGTH_BITS).bitwiseOR(length)

    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE))), code)


def _length(code: Column) -> Column:
    return code.bitwiseAND(F.lit(LONGEST))


def _run_ends(codes: Column, least_run: int) -> Column:
    """For every line, the last line of the shortest run from there with ``least_run`` bytes, or null."""
    # The bytes of a run so far are kept above the number of its lines.
    enough = least_run << LENGTH_BITS

    def step(length: Column) -> Column:
        return F.shiftleft(F.greatest(length, F.lit(1).cast("long")), LENGTH_BITS) + 1

    def sums(steps: Column) -> Column:
        """For every line, the sum of ``NEAR_LINES`` steps from there, or null."""
        return F.transform(steps, lambda first, i: sum((F.get(steps, i + k) for k in range(1, NEAR_LINES)), first))

    def ends(lengths: Column, steps: Column, sums: Column) -> Column:
        def grown(start: Column, run: Column, first: int, lines: int) -> Column:
            """The end, when the run has the size ``run`` before its line ``first``."""
            size = F.aggregate(
                F.slice(steps, start + first + 1, lines), run, lambda r, step: F.when(r >= enough, r).otherwise(r + step)
            )
            return once(size, lambda r: F.when(r >= enough, start + _length(r).cast("int") - 1))

        def end(length: Column, start: Column) -> Column:
            # Plain sums: a variable for every sum costs far more than adding again.
            size, near = length, F.when(length >= least_run, start)
            for more in range(1, NEAR_LINES):
                size = size + F.get(lengths, start + more)
                near = near.when(size >= least_run, start + more)
            near = near.when(size.isNotNull(), grown(start, F.lit(0).cast("long"), 0, NEAR_LINES))
            # Short lines: whole sums lead close to the end.
            one = F.get(sums, start)
            two = one + F.get(sums, start + NEAR_LINES)
            three = two + F.get(sums, start + 2 * NEAR_LINES)
            far = (
                F.when(two >= enough, grown(start, one, NEAR_LINES, NEAR_LINES))
                .when(three >= enough, grown(start, two, 2 * NEAR_LINES, NEAR_LINES))
                .otherwise(grown(start, one, NEAR_LINES, least_run))
            )
            return F.when(one < enough, far).otherwise(near)

        return F.transform(lengths, end)

    return once(
        F.transform(codes, _length),
        lambda lengths: once(
            F.transform(lengths, step), lambda steps: once(sums(steps), lambda whole: ends(lengths, steps, whole))
        ),
    )


def _selected_runs(codes: Column, least_run: int) -> Column:
    """``code`` and ``first`` line of the runs that have the smallest hash of some three neighbouring ones.

    Runs that start with a long line are selected as well.
    """

    def hashed(ends: Column) -> Column:
        return F.filter(
            F.transform(
                ends,
                lambda end, first: F.when(
                    end.isNotNull(),
                    F.struct(F.xxhash64(F.slice(codes, first + 1, end - first + 1)).alias("code"), first.alias("first")),
                ),
            ),
            lambda run: run.isNotNull(),
        )

    def chosen(runs: Column) -> Column:
        def selected(run: Column, i: Column) -> Column:
            def below(distance: int) -> Column:
                # Of equal hashes the first one counts as smaller; there is nothing beyond either end.
                other = F.get(runs, i + distance)["code"]
                return F.coalesce(run["code"] < other if distance < 0 else run["code"] <= other, F.lit(True))

            # The last, the middle or the first of some three neighbours.
            in_window = (below(-1) & (below(-2) | below(1))) | (below(1) & below(2))
            # Few long lines fill a passage, so there may be no whole window of them in it.
            return (_length(F.get(codes, run["first"])) >= LONG_LINE) | in_window

        return F.filter(runs, selected)

    return once(once(_run_ends(codes, least_run), hashed), chosen)


def _with_distance(runs: Column) -> Column:
    """Sorted runs; ``distance`` is that to the one before with the same hash in this document, or null."""

    def marked(run: Column, i: Column) -> Column:
        before = F.get(runs, i - 1)
        return F.struct(
            run["code"].alias("code"),
            run["first"].alias("first"),
            F.when((i > 0) & (before["code"] == run["code"]), run["first"] - before["first"]).alias("distance"),
        )

    return F.transform(runs, marked)


def _equal_stretches(codes: Column, earlier: Column, distance: Column, within: Column, least_run: int) -> Column:
    """Stretches of at least ``least_run`` bytes whose lines equal those ``distance`` lines before in ``earlier``.

    ``within`` tells that both are the same text.  A stretch then ends before it
    would be compared with its own beginning.
    """
    first = F.greatest(distance, F.lit(0))
    last = F.least(F.size(codes), F.size(earlier) + distance) - 1
    equal = F.filter(F.sequence(first, last), lambda i: F.get(codes, i) == F.get(earlier, i - distance))
    start = F.struct(
        F.array().cast(RUNS).alias("done"), F.lit(0).alias("first"), F.lit(-2).alias("last"), F.lit(0).cast("long").alias("bytes")
    )

    def closed(state: Column) -> Column:
        run = F.array(F.struct(state["first"].alias("first"), state["last"].alias("last")))
        return F.when(state["bytes"] >= least_run, F.concat(state["done"], run)).otherwise(state["done"])

    def step(state: Column, line: Column) -> Column:
        size = F.greatest(_length(F.get(codes, line)), F.lit(1).cast("long"))
        goes_on = (line == state["last"] + 1) & ~(within & (line - state["first"] >= distance))
        return F.when(
            goes_on,
            F.struct(
                state["done"].alias("done"),
                state["first"].alias("first"),
                line.alias("last"),
                (state["bytes"] + size).alias("bytes"),
            ),
        ).otherwise(F.struct(closed(state).alias("done"), line.alias("first"), line.alias("last"), size.alias("bytes")))

    return F.when(last >= first, F.aggregate(equal, start, step, closed))


def _merged(runs: Column) -> Column:
    """Runs that overlap or touch as one, by first line."""
    start = F.struct(F.array().cast(RUNS).alias("done"), F.lit(0).alias("first"), F.lit(-1).alias("last"))

    def closed(state: Column) -> Column:
        run = F.array(F.struct(state["first"].alias("first"), state["last"].alias("last")))
        return F.when(state["last"] >= state["first"], F.concat(state["done"], run)).otherwise(state["done"])

    def step(state: Column, run: Column) -> Column:
        return F.when(
            run["first"] <= state["last"] + 1,
            F.struct(
                state["done"].alias("done"),
                state["first"].alias("first"),
                F.greatest(state["last"], run["last"]).alias("last"),
            ),
        ).otherwise(F.struct(closed(state).alias("done"), run["first"].alias("first"), run["last"].alias("last")))

    return F.aggregate(F.array_sort(runs), start, step, closed)


def repeated_runs(docs: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """``doc_id, version, runs``: first and last lines of all runs that repeat earlier text.

    ``version`` is a hash of the text, which tells rows with the same ``doc_id`` apart.
    """
    lines = saved(
        docs.where("doc_id is not null and text is not null").select(
            "doc_id", F.xxhash64("text").alias("version"), line_codes(text_lines(F.col("text"))).alias("codes")
        ),
        "line-codes",
    )
    # True of every row; stated here, it gives all joins below the same filter and so the same shuffle.
    lines = lines.where("version is not null")
    selected = once(once(F.col("codes"), lambda c: F.sort_array(_selected_runs(c, least_run))), _with_distance)
    runs = saved(lines.select("doc_id", F.inline(selected)), "selected-runs")
    fresh = runs.where("distance is null")
    # Few runs repeat; once stored, their number decides how they are joined.
    sources = saved(
        fresh.groupBy("code")
        .agg(F.min("doc_id").alias("source"), F.min_by("first", "doc_id").alias("place"), F.count("*").alias("_times"))
        .where("_times > 1")
        .select(F.col("code").alias("_code"), "source", "place"),
        "repeated-runs",
    )
    # One row per two texts and distance, however many runs they share there.
    across = (
        fresh.join(sources, (F.col("code") == F.col("_code")) & (F.col("doc_id") > F.col("source")))
        .select("doc_id", "source", (F.col("first") - F.col("place")).alias("distance"))
        .distinct()
    )
    inside = runs.where("distance is not null").select("doc_id", "distance").distinct()
    # Few texts are the first place of a repetition; only their lines are moved on.  Their
    # version is read as well, so that all joins by doc_id share one shuffle of the lines.
    first_places = sources.select("source").distinct()
    earlier = lines.join(first_places, F.col("doc_id") == F.col("source"), "left_semi").select(
        F.col("doc_id").alias("source"), F.col("version").alias("earlier_version"), F.col("codes").alias("earlier")
    )

    def stretches(earlier: str, within: bool) -> Column:
        return _equal_stretches(F.col("codes"), F.col(earlier), F.col("distance"), F.lit(within), least_run)

    # A copy of a whole text repeats all of it; its lines need no comparing.
    copied = (F.col("version") == F.col("earlier_version")) & (F.col("distance") == 0)
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.size("codes") - 1).alias("last")))
    places = ["doc_id", "version"]
    found = (
        across.join(lines, "doc_id")
        .join(earlier, "source")
        .select(*places, F.when(copied, whole).otherwise(stretches("earlier", False)).alias("runs"))
    )
    found = found.unionByName(inside.join(lines, "doc_id").select(*places, stretches("codes", True).alias("runs")))
    return (
        found.where(F.size("runs") > 0)
        .groupBy(*places)
        .agg(_merged(F.flatten(F.collect_list("runs"))).alias("runs"))
    )


def drop_repeated_lines(docs: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``.

    Adds ``n_removed``, the number of lines cut.  Every run of whole lines goes
    that repeats at least ``least_run`` bytes of earlier text.  All rows stay,
    with an empty text where everything was a repetition.  A null text stays
    null and a null ``doc_id`` keeps its text.  Rows that share a ``doc_id``
    count as one place in the order, so what both hold stays in both.  An
    earlier column named ``n_removed`` is replaced.
    """
    found = repeated_runs(docs.select("doc_id", "text"), least_run).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("runs").alias("_runs")
    )
    columns = [c for c in docs.columns if c != "n_removed"]
    rows = docs.select(packed(docs, ["text", "n_removed"]), F.col("doc_id").alias("_own_id"), F.col("text").alias("_text"))
    marked = rows.join(
        found, (F.col("_own_id") == F.col("_id")) & (F.xxhash64("_text") == F.col("_version")), "left"
    )

    def cut(lines: Column) -> Column:
        kept = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda run: i.between(run["first"], run["last"])))
        return once(
            kept,
            lambda rest: F.struct(F.array_join(rest, "").alias("text"), (F.size(lines) - F.size(rest)).alias("removed")),
        )

    marked = marked.withColumn("_cut", F.when(F.col("_runs").isNotNull(), once(text_lines(F.col("_text")), cut)))
    text = F.when(F.col("_cut").isNotNull(), F.col("_cut.text")).otherwise(F.col("_text")).alias("text")
    cleaned = unpacked(marked, text, F.coalesce("_cut.removed", F.lit(0)).alias("n_removed"))
    return cleaned.select(*(F.col(f"`{c}`") for c in columns), "n_removed")
