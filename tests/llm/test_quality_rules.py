"""Measures against a plain count, and rules on held-out documents."""

import random
import re

import corpus_cases as corpus
import numpy as np

from ipcover.llm import jobs, quality_rules

TEXTS = [
    None, "", " \t\n", "one", "a b c", "ha ha ha ha", "A a A a A a", "x y z x y z w", "é ü é ü é ü #*$%&|<>\x85\xa0 b",
    "line one\nline one\n\n\n line one\nline one\r\nline one\r", "\x1c\x1d a\x1cb a\x1cb a\x1cb a\x1cb", "a b c d " * 300,
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("ab \n#", k=rng.randint(1, 90))) for _ in range(200)]
    got = quality_rules.measure(corpus.frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:6] == plain_measures(texts[r["doc_id"]]), repr(texts[r["doc_id"]])


def labelled(rng, rows):
    """Made-up documents: plain sentences are good, those full of marks or shouting are poor."""
    texts, labels = [], []
    for i in range(rows):
        text = corpus.sentence(rng, rng.randint(60, 200))
        kind = i % 5
        if kind == 0:
            text = " ".join(w + rng.choice(["***", "$$$", "|"]) for w in text.split())
        elif kind == 1:
            text = text.upper().replace(" ", "!! ")
        texts.append(text)
        labels.append(int(kind > 1))
    return texts, labels


def test_rules_hold_on_documents_they_were_not_learned_from(spark):
    texts, labels = labelled(random.Random(1), 900)
    measured = quality_rules.measure(corpus.frame(spark, texts))
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i < 600] + [(601, None)], "doc_id long, label int")
    rules = quality_rules.learn(measured, known)
    assert rules
    judged = quality_rules.judge(measured.selectExpr("*", "'own' as rule"), rules).where("doc_id >= 600").collect()
    right = [r["keep"] == bool(labels[r["doc_id"]]) for r in judged]
    assert sum(right) / len(right) >= 0.98
    assert all(r["keep"] for r in judged if labels[r["doc_id"]])
    assert all((r["rule"] is None) == r["keep"] for r in judged)


def test_labels_of_one_kind_teach_nothing(spark):
    measured = quality_rules.measure(corpus.frame(spark, TEXTS))
    known = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, label int")
    assert quality_rules.learn(measured, known) == []
    assert quality_rules.learn(measured, known.limit(0)) == []
    assert quality_rules.judge(measured, []).where("keep").count() == len(TEXTS)


def test_rules_are_not_made_from_noise():
    rng = np.random.default_rng(3)
    features = {name: rng.random(900) for name in quality_rules.FEATURES}
    assert quality_rules.decision_list(features, rng.random(900) < 0.3) == []


def test_quality_job_on_odd_rows_and_no_rows(spark, scratch):
    docs = corpus.frame(spark, TEXTS * 2)
    docs.write.parquet(f"{scratch}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    labels = spark.createDataFrame([(1, 0, 0), (11, 1, 0)], "doc_id long, quality int, toxic int")
    for folder in ("some", "none"):
        labels.write.parquet(f"{scratch}/{folder}/labels.parquet")
    got = {r["doc_id"]: r for r in jobs.judge_quality(spark, f"{scratch}/some").collect()}
    assert len(got) == 2 * len(TEXTS)
    assert all(r["base_failed"] and not r["kept"] for r in got.values())
    assert jobs.judge_quality(spark, f"{scratch}/none").count() == 0
