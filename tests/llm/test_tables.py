"""URL rules, shards, mixing and the pipeline on small tables."""

import random
from collections import Counter

import corpus_cases as corpus
from pyspark.sql import functions as F

import corpus_pipeline
from ipcover.llm import jobs, mixing, sharding, url_filter

URLS = [
    None, "", "no scheme", "http://", "HTTP://A.Example.COM/en/x?y#z", "https://www.example.com/en/", "http://example.com/en",
    "http://example.com", "http://example.com/EN/", "x://b.net/es/1", "x://net/fr/", "x://b.net//es/", "x://notexample.com/en/",
    "x://b.org/en/", "x://a.b.c.d.example.com/en/a/b/c?q=://net/es/", "x://com./en/", "x://É.net/es/",
]


def plain_verdict(url):
    rest = (url or "").partition("://")
    host = path = ""
    if rest[1]:
        tail = rest[2]
        end = min([tail.find(c) for c in "/?#" if c in tail], default=len(tail))
        host = "".join(c.lower() if c.isascii() else c for c in tail[:end])
        path = tail[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), h + p, v) for h, p, v in jobs.URL_RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_equal_plain_matching(spark):
    rows = [(i, u, "kept") for i, u in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(r["url"]), r["url"]
    nothing = url_filter.judge_urls(pages, rules.limit(0), default="block").select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in nothing] == [(None, "block")]


def test_rule_paths_may_end_inside_a_name(spark):
    rules = spark.createDataFrame([("ex.org", "/ab", "block"), ("ex.org", "", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("x://ex.org/abc",), ("x://ex.org/ac",)], "url string")
    assert {r["path"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()} == {"/abc": "block", "/ac": "allow"}


def test_shards_are_full_and_gapless(spark):
    rows = [(i if i % 10 else None, "x" * (i % 7), i) for i in range(1003)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharding.assign_shards(table, "doc_id", 8).collect()
    assert len(placed) == len(rows)
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(table.limit(0), "doc_id", 8).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    table = spark.range(20_000).withColumnRenamed("id", "doc_id")
    old, new = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(table, "doc_id", n).collect()} for n in (8, 9))
    assert sum(old[i] != new[i] for i in old) < 0.4 * len(old)


def test_settled_quotas_follow_the_ring():
    quotas = sharding.settle({0: 5, 2: 1}, [1, 0, 2], 3)
    filled = Counter(q.shard for q in quotas for _ in range(q.first_rank, q.last_rank + 1))
    assert filled == {0: 2, 1: 2, 2: 2}
    assert [(q.arc, q.shard, q.first_slot) for q in quotas] == [(0, 1, 0), (2, 2, 0), (0, 0, 0), (0, 2, 1)]


def test_raked_weights_reach_the_targets(spark):
    cells = [(s, k, 1000 * (1 + i * j)) for i, s in enumerate(["a", "b", None]) for j, k in enumerate(["x", "y"])]
    table = spark.createDataFrame(cells, "source string, topic string, words long")
    raked = mixing.rake(table, {"source": {"a": 1, "b": 1}, "topic": {"x": 1, "y": 1}}, keep=0.2, settled=1e-7).collect()
    total = 0.2 * sum(c[2] for c in cells)
    for column, values in (("source", ["a", "b"]), ("topic", ["x", "y"])):
        for value in values:
            assert abs(sum(r["words"] * r["probability"] for r in raked if r[column] == value) - total / 2) < 1e-3 * total
    assert all(r["probability"] == 0 for r in raked if r["source"] is None)


def test_weights_equal_a_plain_fitting_loop_and_tell_what_is_missed(spark):
    rng = random.Random(4)
    cells = [(s, t, rng.randrange(50, 900)) for s in ("a", "b", None) for t in ("x", "y", "z")]
    cells[2] = ("a", "z", 5)
    goals = [{"a": 0.6, "b": 0.3, None: 0.1}, {"x": 0.2, "y": 0.2, "z": 0.6}]
    total = 0.7 * sum(c[2] for c in cells)
    fitted = {c[:2]: 0.7 * c[2] for c in cells}

    def held(axis, value):
        return sum(w for cell, w in fitted.items() if cell[axis] == value)

    for _ in range(400):
        for axis, goal in enumerate(goals):
            scales = {value: share * total / held(axis, value) for value, share in goal.items()}
            fitted = {c[:2]: min(c[2], fitted[c[:2]] * scales[c[axis]]) for c in cells}
    # Null has no name in a rule, so the same table is raked with a name for it.
    named = [(s or "none", t, w) for s, t, w in cells]
    rules = {"s": {k or "none": v for k, v in goals[0].items()}, "t": goals[1]}
    raked = mixing.rake(spark.createDataFrame(named, "s string, t string, words long"), rules, 0.7, settled=1e-9).collect()
    for row in raked:
        source = None if row["s"] == "none" else row["s"]
        assert abs(row["probability"] * row["words"] - fitted[source, row["t"]]) < 1e-3 * total
        assert abs(row["reached"]["s"] - held(0, source) / (goals[0][source] * total)) < 1e-3
        assert abs(row["reached"]["t"] - held(1, row["t"]) / (goals[1][row["t"]] * total)) < 1e-3
    assert min(row["reached"]["t"] for row in raked) < 0.99


def test_sampling_keeps_every_row_and_the_share(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    plan = mixing.sampling_plan(docs.withColumns({"words": F.lit("clash"), "_cell": F.lit(1)})).collect()
    assert len(plan) == docs.count() and all(r["_cell"] == 1 for r in plan)
    words = sum(r["words"] for r in plan)
    # Targets beyond what a cell holds are cut, so a little less may be kept.
    assert mixing.KEEP - 0.08 < sum(r["words"] * r["probability"] for r in plan) / words <= mixing.KEEP + 1e-6
    assert all(0 <= r["probability"] <= 1 for r in plan)
    odd = corpus.frame(spark, [None, "", "a b"]).withColumn("lang", F.lit(None).cast("string"))
    assert mixing.sampling_plan(odd).count() == 3
    assert mixing.sampling_plan(odd.limit(0)).count() == 0


def test_pipeline_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = jobs.table(spark, folder, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == corpus_pipeline.COLUMNS
    result = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len({r["doc_id"] for r in result}) < len(texts)
    assert all(r["restored"] for r in result)


def test_documents_without_any_language_label_stay(spark):
    docs = corpus.frame(spark, ["plain words", "日本語", "123 !?", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert {r["doc_id"] for r in kept.collect()} == {0, 1}
