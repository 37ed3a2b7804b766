"""Near duplicates, vector links, components and fingerprints against brute force."""

import hashlib
import random

import corpus_cases as corpus
import numpy as np
import pytest

from ipcover.llm import fingerprints, near_duplicates, shingles, vectors
from ipcover.llm.components import connected_components


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(1000))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [None, "", " \n\t ", "one two", "One  TWO", "two one", "x " * 3000, "é à ü ß ö ñ"]
    for _ in range(12):
        text = corpus.sentence(rng, rng.randint(30, 200))
        out += [text] + [edited(rng, text, rng.randint(0, 4)) for _ in range(rng.randint(0, 5))]
    shared = corpus.sentence(rng, 60)
    out += [shared + " " + corpus.sentence(rng, 40) for _ in range(15)]
    return out


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [corpus.shingles(t) for t in texts]
    links = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = corpus.smallest_reachable(range(len(texts)), links)
    rows = near_duplicates.near_duplicate_groups(corpus.frame(spark, texts).repartition(5)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == expected[row["doc_id"]]
        assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_near_duplicates_of_tables_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    sets = {r["doc_id"]: corpus.shingles(r["text"]) for r in docs.collect()}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if b < a and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = corpus.smallest_reachable(sets, links)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == expected


def test_copies_edited_apart_from_each_other(spark):
    """Copies of one text with few to many edits: some are linked with others, but not with the middle of the group."""
    rng = random.Random(11)
    text = corpus.sentence(rng, 140)
    own = [edited(rng, text, rng.choice([1, 2, 3, 4, 5, 6, 7])) for _ in range(250)]
    own += [edited(rng, own[i], rng.randint(1, 3)) for i in range(0, 250, 5)]
    sets = [corpus.shingles(t) for t in own]
    links = [
        (a, b) for a in range(len(own)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = corpus.smallest_reachable(range(len(own)), links)
    assert len(set(expected.values())) > 5
    docs = corpus.frame(spark, own)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert sum(got[i] == expected[i] for i in expected) >= 0.99 * len(own)

    signed = near_duplicates.signatures(docs).withColumnRenamed("doc_id", "first_id")
    pairs = near_duplicates.hub_groups(signed).count()
    assert pairs <= 10 * len(own) < len(links)


def test_pairs_just_above_the_similarity_are_found(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        words = corpus.sentence(rng, 204).split(" ")
        # Five edits apart from each other leave 175 of 225 shingles.
        other = [f"changed{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
        texts += [" ".join(words), " ".join(other)]
    a, b = corpus.shingles(texts[0]), corpus.shingles(texts[1])
    assert 0.75 <= len(a & b) / len(a | b) < 0.8
    rows = near_duplicates.near_duplicate_groups(corpus.frame(spark, texts)).where("not kept").count()
    assert rows >= 0.99 * 300


def test_near_duplicates_of_odd_rows(spark):
    empty = corpus.frame(spark, [])
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    odd = spark.createDataFrame(
        [(None, "a b c d e f", 1), (3, "a b c d e f", 2), (3, "a b c d e f", 2), (7, "A b c d e f", 3)],
        "doc_id long, text string, hub int",
    )
    rows = near_duplicates.near_duplicate_groups(odd).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in rows) == [
        (-1, -1, True), (3, 3, True), (3, 3, True), (7, 3, False),
    ]
    assert near_duplicates.drop_near_duplicates(odd).columns == ["doc_id", "text", "hub"]


def test_components_of_chain_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = corpus.smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: c for n, c in expected.items() if n != 200}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(60):
        base = rng.standard_normal(64)
        for _ in range(rng.integers(1, 5)):
            noisy = base + rng.standard_normal(64) * rng.choice([0.0, 0.1, 0.3, 0.4])
            rows.append((len(rows), [float(x) for x in noisy.astype(np.float32)], int(rng.integers(0, 2))))
    rows += [(len(rows) + i, v, k) for i, (v, k) in enumerate([
        (None, 1), ([], 1), ([0.0] * 64, 1), ([float("nan")] + [1.0] * 63, 1), ([None] + [1.0] * 63, 1),
        ([float("inf")] * 64, 1), ([1.0] * 64, None), ([1.0] * 64, 1), ([2.0] * 64, 1), ([1.0] * 64, 1), ([1.0] * 8, 1),
    ])]
    good = {
        i: (k, np.array(v) / np.linalg.norm(v))
        for i, v, k in rows
        if k is not None and v and None not in v and np.isfinite(v).all() and any(v)
    }
    links = [
        (a, b) for a, (k, x) in good.items() for b, (m, y) in good.items()
        if b < a and k == m and len(x) == len(y) and x @ y >= 0.93
    ]
    expected = corpus.smallest_reachable(range(len(rows)), links)
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["n_links"] == sum(row["vec_id"] in link for link in links), row
        assert row["component_id"] == expected[row["vec_id"]]
        assert row["kept"] == (row["component_id"] == row["vec_id"])


def test_links_at_the_least_cosine_are_found_in_large_tables(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30_000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    across = rng.standard_normal((500, 64))
    across -= (across * base[:500]).sum(axis=1, keepdims=True) * base[:500]
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    x = np.concatenate([base, 0.931 * base[:500] + np.sqrt(1 - 0.931**2) * across])
    expected = np.concatenate([(part @ x.T >= 0.93).sum(axis=1) - 1 for part in np.array_split(x, 32)])
    rows = [(i, v, 0) for i, v in enumerate(x.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vectors.link_vectors(df).collect()}
    assert expected.sum() >= 1000
    assert all(got[i] <= n for i, n in enumerate(expected))
    assert sum(got.values()) >= 0.995 * expected.sum()


def test_short_vectors_are_linked(spark):
    rows = [(0, [1.0], 0), (1, [2.0], 0), (2, [-1.0], 0), (3, [1.0, 0.1], 0), (4, [1.0, 0.2], 0), (5, [0.0, 1.0], 0)]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5}


def test_shingle_sets_come_with_the_hubs_they_go_to(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "c d"), (2, None), (3, "e f"), (None, "g h")], "doc_id long, text string")
    ids = spark.createDataFrame([(1, [1, 2]), (2, [1])], "id long, hubs array<long>")
    got = near_duplicates.shingle_sets(ids, docs, 5).collect()
    assert sorted((r["id"], sorted(r["hubs"]), len(r["shingles"])) for r in got) == [(1, [1, 2], 1), (1, [1, 2], 1), (2, [1], 0)]


def test_filters_with_the_same_vectors_are_compared_once(spark, monkeypatch):
    kept = []
    first = vectors.first_of_equal_filters
    monkeypatch.setattr(vectors, "first_of_equal_filters", lambda shared: kept.append((shared, first(shared))) or kept[0][1])
    rng = np.random.default_rng(6)
    base = rng.standard_normal((20, 32))
    rows = [(i, x.tolist(), 0) for i, x in enumerate(np.concatenate([base, base + rng.standard_normal((20, 32)) * 0.02]))]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["vec_id"] % 20, r["n_links"]) for r in got} == {(r["component_id"], 1) for r in got}
    every, once = (df.select("filter").distinct().count() for df in kept[0])
    assert once <= 40 < 200 < every


def test_ids_with_several_vectors_are_linked_by_all_of_them(spark):
    one, other = np.eye(32)[:2].tolist()
    rows = [(1, one, 0), (1, other, 0), (2, [*one[:-1], 0.1], 0), (3, [*other[:-1], 0.1], 0)]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["component_id"] for r in got} == {1}
    assert {r["vec_id"] for r in got} == {1, 2, 3}


def test_large_filters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(4)
    base = rng.standard_normal(32)
    rows = [(i, [float(x) for x in base + rng.standard_normal(32) * 0.02], 0) for i in range(50)]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(49, 0)}


def test_shingle_hashes_tell_sets_apart(texts):
    for text in texts:
        assert len(shingles.shingle_hashes(text)) == len(corpus.shingles(text))
    long = "".join(corpus.sentence(random.Random(1), 50) + "\n" for _ in range(4000))
    assert len(shingles.shingle_hashes(long)) == len(corpus.shingles(long))


def test_sketches_estimate_and_merge(texts):
    rng = random.Random(9)
    a, b = corpus.sentence(rng, 2000), corpus.sentence(rng, 2000)
    both = fingerprints.sketch(a + " " + b)
    merged = fingerprints.merge(fingerprints.sketch(a), fingerprints.sketch(b))
    assert fingerprints.resemblance(both, merged) > 0.95
    assert abs(fingerprints.distinct_shingles(merged) / 3992 - 1) < 0.35
    assert fingerprints.containment(fingerprints.sketch(a), both) > 0.8
    assert (fingerprints.from_text(fingerprints.to_text(both)) == both).all()


def test_edited_fingerprints(spark, texts):
    docs = corpus.frame(spark, texts).repartition(4)
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edit(docs).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        changed = text[: len(text) - quarter] + following[:quarter]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        for column, other in (("near_edited", changed), ("near_next", following)):
            x, y = corpus.shingles(text), corpus.shingles(other)
            exact = len(x & y) / len(x | y) if x | y else 1.0
            assert abs(rows[i][column] - exact) < 0.25
    assert fingerprints.compare_with_edit(corpus.frame(spark, [])).count() == 0
