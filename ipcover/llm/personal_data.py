"""Personal data in texts: patterns, and terms that give a protected value away.

E-mail addresses, IP addresses, payment cards and telephone numbers are found
by pattern and checks.  The values found are the protected entities.  How much
a term discloses of an entity is measured on the corpus: the pointwise mutual
information of the two over the lines they share, relative to the information
content of the entity itself.  Terms above the threshold are spans of their own
wherever they occur, as they give the entity away where it is not named too.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.config import reliable_checkpoint
from ipcover.llm.rows import once, packed, saved, unpacked

# A match starts where the one before ended or where its first characters do,
# which finds the leftmost match without trying every character of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]

# A text without the character has no match of the kind.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}

OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Share of an entity's information that a term may disclose, and the fewest
# distinct lines that count as evidence of it.
DISCLOSURE = 0.75
LEAST_LINES = 3

# Terms up to this number are sent to every task; beyond it the joins are shuffled.
LISTED_TERMS = 10_000

SPAN = "struct<kind:int,start:int,end:int,value:string>"
WORD = r"[\p{L}\p{N}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# What a match must pass besides its pattern.
CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: span["value"].rlike(f"^{OCTET}(?:\\.{OCTET}){{3}}$"),
    "card": lambda span: F.length(_digits(span["value"])).between(13, 19) & F.call_function("luhn_check", _digits(span["value"])),
    "phone": lambda span: F.length(_digits(span["value"])).between(9, 15),
}


def occurrences(text: Column, pattern: Column, kind: int) -> Column:
    """Spans of all matches: the lengths of the pieces between them give their places."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        first = state["end"] + F.length(piece["gap"])
        last = first + F.length(piece["match"])
        span = F.struct(
            F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), piece["match"].alias("value")
        )
        return F.struct(last.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(found: Column) -> Column:
        pieces = F.zip_with(
            F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))
        )
        return F.aggregate(pieces, start, step, lambda state: state["spans"])

    return once(matches, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(f"array<{SPAN}>")))


def base_spans(text: Column) -> Column:
    """Valid matches of all patterns by kind, then start; ends are exclusive."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        checked = F.filter(occurrences(text, F.lit(pattern), i), CHECKS[kind])
        found.append(F.when(F.contains(text, F.lit(NEEDED[kind])), checked).otherwise(none))
    return F.concat(*found)


def disclosing_terms(
    docs: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE, least_lines: int = LEAST_LINES
) -> DataFrame:
    """``entity, term`` where the term gives the entity away.

    ``docs`` has ``text``; ``found`` has the ``text`` of those with base spans.
    Equal lines count once, so copies are no evidence.
    """
    lines = found.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    named = lines.select("line", F.array_distinct(F.transform(base_spans(F.col("line")), lambda s: s["value"])).alias("entities"))
    named = named.where(F.size("entities") > 0)

    def bare(line: Column, entities: Column) -> Column:
        """The line without the entities, so that their own parts are no terms."""
        return F.aggregate(entities, line, lambda left, entity: F.replace(left, entity, F.lit(" ")))

    terms = F.array_distinct(F.regexp_extract_all(F.lower(bare(F.col("line"), F.col("entities"))), F.lit(WORD), F.lit(0)))
    pairs = named.select(F.explode("entities").alias("entity"), terms.alias("terms"))
    together = (
        pairs.select("entity", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(F.count(F.lit(1)).alias("both"))
        .where(F.col("both") >= least_lines)
    )
    alone = pairs.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_lines")).where(F.col("entity_lines") >= least_lines)
    together = reliable_checkpoint(together.join(alone, "entity"))

    wanted = reliable_checkpoint(together.select(F.col("term").alias("wanted")).distinct())
    n_wanted = wanted.count()
    if n_wanted == 0:
        return together.select("entity", "term")
    if n_wanted <= LISTED_TERMS:
        wanted = F.broadcast(wanted)
    corpus = docs.select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("id"), "line")
    words = corpus.select("id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("line"), F.lit(WORD), F.lit(0)))).alias("term"))
    # Sketches of the distinct lines merge before the shuffle; their 2% error
    # hardly moves a logarithm.
    counts = (
        words.join(wanted, F.col("term") == F.col("wanted"), "left_semi")
        .groupBy("term")
        .agg(F.approx_count_distinct("id", 0.02).alias("term_lines"))
    )
    total = corpus.agg(F.approx_count_distinct("id", 0.01)).first()[0]
    information = F.lit(log(total)) - F.log("entity_lines")
    mutual = F.log("both") + log(total) - F.log(F.greatest("term_lines", "both")) - F.log("entity_lines")
    return together.join(counts, "term").where((information > 0) & (mutual >= information * disclosure)).select("entity", "term")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, least_lines: int = LEAST_LINES) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (exclusive, in code points) and value.

    Kinds are numbered as in ``KINDS``; spans come by kind, then start.  Null
    and empty texts have none.  An earlier column named ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    with_entities = reliable_checkpoint(docs.select(text.alias("text")).where(F.size(base_spans(F.col("text"))) > 0))
    terms = reliable_checkpoint(disclosing_terms(docs, with_entities, disclosure, least_lines).select("term").distinct())
    n_terms = terms.count()
    rows = docs.select(packed(docs, ["spans"]), text.alias("_text"), base_spans(text).alias("_base"))
    if n_terms == 0:
        return unpacked(rows, F.col("_base").alias("spans"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(WORD), F.lit(0)))
    if n_terms <= LISTED_TERMS:
        listed = [r["term"] for r in terms.collect()]
        rows = rows.withColumn("_any", F.array_join(F.filter(words, lambda word: word.isin(listed)), "|"))
    else:
        # Texts with equal hashes would only be searched for each other's terms as well.
        holding = saved(
            rows.select(F.xxhash64("_text").alias("_text_id"), F.explode(words).alias("term"))
            .join(terms, "term")
            .groupBy("_text_id")
            .agg(F.array_join(F.collect_set("term"), "|").alias("_any")),
            "text-terms",
        )
        rows = rows.join(holding, F.xxhash64("_text") == F.col("_text_id"), "left")
    none = F.array().cast(f"array<{SPAN}>")
    exact = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("_any"), F.lit(r")(?![\p{L}\p{N}])"))
    rows = rows.withColumn("_terms", F.when(F.col("_any") != "", occurrences(F.col("_text"), exact, len(PATTERNS))).otherwise(none))
    outside = F.filter(
        "_terms", lambda term: ~F.exists("_base", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))
    )
    return unpacked(rows, F.concat("_base", outside).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind in angle brackets; overlapping spans merge."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(
            span["start"] >= state["at"],
            F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.get(names, span["kind"])).alias("out")),
        ).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    return F.aggregate(
        ordered, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )
