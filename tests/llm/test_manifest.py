"""The Merkle manifest against a plain tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ipcover.llm import jobs, manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, the siblings below it as (left, right) lists per level."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at // 16 * 16
            paths[i].append((nodes[first:at], nodes[at + 1 : first + 16]))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def record(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def lowered(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def write(spark, scratch, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")


def test_manifest_equals_a_plain_tree(spark, scratch):
    sizes = {None: 1, "": 2, "b": 16, "a": 17, "ä": 256, "hot": 4400, "z": 257}
    rows, next_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = [None, "", "all lower", "Some CAPS é Ü", "x" * 3000][next_id % 5]
            rows.append(((next_id * 7919) % 100_003, source, [None, "en"][next_id % 2], next_id % 9, text, "mine"))
            next_id += 1
    write(spark, scratch, rows)
    got = {r["doc_id"]: r for r in jobs.document_manifest(spark, scratch).collect()}
    assert len(got) == len(rows)

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row[:5])
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([record(r) for r in groups[s]]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    for place, source in enumerate(names):
        subroot, paths = trees[source]
        for row, path in zip(groups[source], paths):
            found = got[row[0]]
            path = path + tops[place]
            tampered = __import__("zlib").crc32(str(row[0]).encode()) % 5 == 0
            digest = record((*row[:4], lowered(row[4]))) if tampered else record(row)
            same = digest == record(row)
            for left, right in path:
                digest = sha(*left, digest, *right)
            assert (found["leaf"], found["subroot"], found["root"]) == (record(row), subroot, root)
            assert found["proof_sha256"] == sha(*(d for left, right in path for d in left + right))
            assert found["folded_root"] == digest
            assert found["verified"] == same


def test_many_groups_and_equal_rows(spark):
    rows = [(i // 2, str(i // 2 % 300), f"{i // 2:064x}") for i in range(1200)]
    table = spark.createDataFrame(rows, "id long, part string, digest string").withColumn("claim", F.col("digest"))
    got = manifest.prove_rows(table, "part", "id", "digest", "claim").collect()
    assert len(got) == 1200
    assert all(r["verified"] for r in got)
    assert len({r["root"] for r in got}) == 1
    assert len({r["subroot"] for r in got}) == 300


def test_one_row_and_no_rows(spark, scratch):
    table = spark.createDataFrame([(None, None, "ab", "cd")], "id long, part string, digest string, claim string")
    (row,) = manifest.prove_rows(table, "part", "id", "digest", "claim").collect()
    assert (row["subroot"], row["root"], row["proof_sha256"]) == ("ab", "ab", sha())
    assert (row["folded_root"], row["verified"]) == ("cd", False)
    assert manifest.prove_rows(table.limit(0), "part", "id", "digest", "claim").count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 200, 256])
def test_places_in_the_log(leaves):
    digests = [sha(str(i)) for i in range(leaves)]
    levels = manifest.levels_above(leaves)
    log = manifest.append_log(digests, levels)
    for level in range(levels + 1):
        for i, digest in enumerate(digests):
            place = 64 * manifest.position(level, i, leaves)
            assert log[place : place + 64] == digest
        digests = [sha(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
    assert len(log) == 64 * (1 + manifest.position(levels, 0, leaves))
