"""Line dedup, personal data, languages and segmentations of small made-up texts."""

import random
import re
from collections import Counter
from math import exp

import corpus_cases as corpus
import pytest
import regex
from pyspark.sql import functions as F

from ipcover.llm import jobs, language, line_dedup, personal_data, segmentation


def test_repeated_passages_go_and_first_copies_stay(spark):
    rng = random.Random(2)
    passage = " ".join(corpus.sentence(rng, 9) for _ in range(6))
    own = [" ".join(corpus.sentence(rng, 8) for _ in range(5)) for _ in range(6)]
    texts = [
        own[0] + " " + passage + "\n" + own[1],
        own[2] + " cut in mid " + passage + " and on " + own[3],
        own[0] + " " + passage + "\n" + own[1],
        own[4] + "\n" + own[4] + "\n" + own[4],
        "Short line.\n" + own[5],
        "Short line.\n",
        None,
        "",
    ]
    docs = corpus.frame(spark, texts).withColumn("runs", F.lit(1))
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(out) == len(texts)
    assert out[0]["text"] == texts[0] and out[0]["n_removed"] == 0
    # All of the passage but its first line, which starts inside another one.
    assert passage.split(". ")[2] not in out[1]["text"] and own[2] in out[1]["text"] and own[3] in out[1]["text"]
    assert out[2]["text"] == ""
    assert out[3]["text"].count(own[4].split(".")[2]) == 1
    assert [out[i]["text"] for i in (4, 5, 6, 7)] == texts[4:8]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_end_where_they_are_long_enough(spark):
    rng = random.Random(5)
    longest = [0, 1, 3, 9, 30, 90]
    docs = [[rng.randint(0, rng.choice(longest[: 1 + n % 6])) for _ in range(n)] for n in range(180)]

    def end(lengths, start):
        """The first lines count as they are; where they don't suffice, an empty line counts as one byte."""
        for least, most in ((0, line_dedup.NEAR_LINES), (1, len(lengths))):
            size = 0
            for i, length in enumerate(lengths[start : start + most]):
                size += max(length, least)
                if size >= line_dedup.LEAST_RUN:
                    return start + i
            if start + line_dedup.NEAR_LINES > len(lengths):
                return None
        return None

    rows = spark.createDataFrame([(d,) for d in docs], "codes array<long>")
    ends = line_dedup._run_ends(F.col("codes"), line_dedup.LEAST_RUN)
    for codes, found in rows.select("codes", ends).collect():
        assert found == [end(codes, i) for i in range(len(codes))]


def test_passages_go_though_their_lines_also_stand_alone(spark):
    rng = random.Random(12)
    lines = [corpus.sentence(rng, 9) for _ in range(7)]
    passage = " ".join(lines)
    own = [corpus.sentence(rng, 30) for _ in range(18)]
    # Every line of the passage stands alone in an earlier document.
    texts = [f"{own[2 * i]} {line} {own[2 * i + 1]}" for i, line in enumerate(lines)]
    texts += [f"{own[14]} {passage} {own[15]}", f"{own[16]} {passage} {own[17]}"]
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(corpus.frame(spark, texts)).collect()}
    assert [out[i] for i in range(8)] == texts[:8]
    assert out[8] == f"{own[16]} {own[17]}"


def test_lines_are_moved_once(spark):
    rng = random.Random(6)
    passage, own = (" ".join(corpus.sentence(rng, 9) for _ in range(5)) for _ in range(2))
    # A copy of a whole text, a copy inside other text and a text that repeats itself.
    docs = corpus.frame(spark, [passage, passage, f"{own}\n{passage}", f"{own}\n{own}"])
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(name, None) for name in names]
    try:
        for name in names:
            spark.conf.set(name, "-1")
        cleaned = line_dedup.drop_repeated_lines(docs)
        out = {r["doc_id"]: r["text"].strip() for r in cleaned.collect()}
    finally:
        for name, value in zip(names, before):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert out == {0: passage, 1: "", 2: own, 3: ""}
    plan = cleaned._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert sum("FileScan" in line and "codes#" in line for line in plan) == 1


def test_runs_that_overlap_their_own_copy_stay(spark):
    rng = random.Random(4)
    block = " ".join(corpus.sentence(rng, 9) for _ in range(5))
    texts = ["Ha ha ha. " * 40, "0, " * 200, block + " " + block + " " + block]
    docs = corpus.frame(spark, texts).selectExpr("*", "1 as _id", "2 as _runs", "3 as _version", "4 as _cut", "5 as _text")
    out = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [out[i]["text"] for i in (0, 1)] == texts[:2]
    assert out[2]["text"].strip() == block
    assert [out[2][c] for c in ("_id", "_runs", "_version", "_cut", "_text")] == [1, 2, 3, 4, 5]


def test_no_long_repetition_is_left_and_nothing_is_lost(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert before.keys() == after.keys()

    def lines(texts):
        return {line.strip() for t in texts for line in regex.split("(?V1)" + line_dedup.LINE_ENDS, t or "")}

    assert lines(before.values()) <= lines(after.values()) | {""}
    seen = set()
    for doc_id in sorted(after):
        words = (after[doc_id] or "").split()
        runs = {tuple(words[i : i + 60]) for i in range(len(words) - 59)}
        assert not runs & seen
        seen |= runs


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(part) > 255 for part in m.group().split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_pattern_spans_equal_plain_search(spark):
    # Made-up addresses, numbers and near misses.
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "é", "𐍈", " ", "\n", "1.2.3.4", "256.1.1.1", "001.2.3.004.5", "-", "+",
             "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+44 20", "12", ".", "(", "word", "🙂", "0"]
    texts = [None, "", "9" * 5000, "a" * 5000 + "@b.c"] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)]
    found = personal_data.find_personal_data(corpus.frame(spark, texts).withColumn("spans", F.lit(0)))
    patterns = F.filter("spans", lambda s: s["kind"] < len(PLAIN))
    for row in found.select("doc_id", personal_data.span_list(patterns).alias("s")).collect():
        assert row["s"] == plain_spans(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_terms_that_disclose_an_entity(spark):
    # Made-up address that always comes with the same unusual name.
    rng = random.Random(6)
    texts = [f"the {w} of zorblax wrote jo@ex.org the {w}" for w in ("letter", "notes", "report", "answer")]
    texts += ["the " + corpus.sentence(rng, 8) for _ in range(60)] + ["Zorblax is flagged where the address is absent"]
    found = personal_data.find_personal_data(corpus.frame(spark, texts))
    rows = {r["doc_id"]: r for r in found.select("doc_id", "spans", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    for i in range(4):
        assert "zorblax" in [s["value"] for s in rows[i]["spans"]]
        assert "the" not in [s["value"] for s in rows[i]["spans"]]
        assert "<email>" in rows[i]["clean"] and "<term>" in rows[i]["clean"] and "zorblax" not in rows[i]["clean"]
    assert [(s["start"], s["end"], s["value"]) for s in rows[64]["spans"]] == [(0, 7, "Zorblax")]
    assert not any(rows[i]["spans"] for i in range(4, 64))


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = jobs.identify_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out").collect()
    assert len(got) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in got) / len(got) > 0.95


def test_languages_of_odd_texts(spark):
    learned = language.learn_prototypes(
        spark.createDataFrame([("aaa bbb aab", "a"), ("xyz zyx", "x"), (None, "n"), ("qq", None)], "text string, lang string")
    )
    assert list(learned) == ["a", "x"]
    texts = [None, "", "123 !?", "AAB bba", "zyxzyx", "日本語", "a" * 300_000]
    out = {r["doc_id"]: r for r in language.predict_language(corpus.frame(spark, texts).withColumn("score", F.lit("s")), learned).collect()}
    assert [out[i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "a", "x"]
    assert all(0 <= r["score"] <= 1 for r in out.values())
    nothing = language.predict_language(corpus.frame(spark, texts), {})
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_a_language_of_one_repeated_text_is_learned(spark, monkeypatch):
    rows = [("guten Morgen liebe Leute", "de")] * 400 + [(f"good morning number {i}", "en") for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert set(language.learn_prototypes(labelled, docs_per_language=20)) == {"de", "en"}
    assert language.learn_prototypes(labelled.limit(0)) == {}
    monkeypatch.setattr(language, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="different languages"):
        language.learn_prototypes(labelled)


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.load_vocabulary(jobs.piece_model_file())


def all_segmentations(word, vocabulary):
    """Probability of every way to cut a short word, by trying them all."""
    text = {int(i): vocabulary.piece_text[slice(*vocabulary.piece_starts[i : i + 2])].tobytes().decode() for i in vocabulary.ids}
    scores = {text[int(i)]: (int(i), s) for i, s in zip(vocabulary.ids, vocabulary.scores)}

    def ways(rest):
        if not rest:
            return [((), 0.0)]
        return [
            ((scores[rest[:n]][0], *ids), scores[rest[:n]][1] + score)
            for n in range(1, len(rest) + 1) if rest[:n] in scores
            for ids, score in ways(rest[n:])
        ]

    weights = {ids: exp(score) for ids, score in ways(" " + word)}
    return {ids: w / sum(weights.values()) for ids, w in weights.items()}


def test_draws_follow_the_lattice_without_replacement(vocabulary):
    exact = all_segmentations("hello", vocabulary)
    n = 4000
    drawn = segmentation.sample_segmentations(["hello"] * n, list(range(n)), vocabulary, 2)
    first, weighted = Counter(), Counter()
    for found in drawn:
        ids = [tuple(i.tolist()) for i, _, _ in found]
        assert len(set(ids)) == 2
        first[ids[0]] += 1
        for key, (_, chance, inclusion) in zip(ids, found):
            assert abs(exp(chance) - exact[key]) < 1e-9
            weighted[key] += exp(chance - inclusion)
    for key, p in exact.items():
        assert abs(first[key] / n - p) < 0.03
        # Weighting by inclusion probability estimates the probability itself.
        assert abs(weighted[key] / n - p) < 0.05


def test_small_lattices_are_drawn_out(vocabulary):
    exact = all_segmentations("to", vocabulary)
    (found,) = segmentation.sample_segmentations(["to"], [1], vocabulary, 50)
    assert {tuple(i.tolist()) for i, _, _ in found} == set(exact)
    assert all(inclusion == 0.0 for _, _, inclusion in found)


def test_segmentations_give_the_text_back(spark):
    texts = ["a", " lead", "two  gaps ", "▁ literal▁", "tab\tline\n\n", "日本 𐍈🙂", "x" * 20_000, "word " * 5000, "", None]
    docs = corpus.frame(spark, texts).withColumn("ids", F.lit("clash"))
    encoded = segmentation.encode_samples(docs, jobs.piece_model_file())
    rows = encoded.collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert all(r["restored"] for r in rows if texts[r["doc_id"]] is not None)
    assert [r["ids"] for r in rows if r["doc_id"] == 9] == [None]
    again = segmentation.encode_samples(docs.repartition(7), jobs.piece_model_file()).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert segmentation.encode_samples(docs.limit(0), jobs.piece_model_file()).count() == 0
