"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band halves, each half made of two minhashes, give
one table key per pair of halves: 2 x 8 halves from 32 minhashes make 64 keys
of four minhashes, which independent bands would need 256 minhashes for.
Documents that share a key are candidates, and every link is confirmed on the
full shingle sets.

Large groups are not compared pair by pair.  Documents with equal sets count as
one.  Every key has a hub, the document that shares most keys with others and
so stands near the middle of its group, and all documents of the key are
compared with the hub.  That links most of a group.  A document that is not
linked to its hub may still be linked to others around it.  These few are
compared with the rest of the group by what sets each apart from the hub, which
gives exact similarities without the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.config import reliable_checkpoint
from ipcover.llm.components import connected_components
from ipcover.llm.rows import packed, saved, unpacked
from ipcover.llm.shingles import WORDS_PER_SHINGLE, mix, shingle_hashes

SIMILARITY_PERCENT = 75

# Band halves per collection and minhashes per half.
HALVES = 8
HALF_WIDTH = 2
MINHASHES = 2 * HALVES * HALF_WIDTH

# Documents not linked to their hub that one task compares with the hub's group.
UNLINKED_PER_TASK = 256

# Size of the filter that picks the texts to compare: bits per document, and at most (32 MB).
BITS_PER_ID = 16
MOST_BITS = 1 << 28

_SEEDS = mix(np.arange(1, 2 * MINHASHES + 1, dtype=np.uint64))
_FACTORS, _OFFSETS = _SEEDS[:MINHASHES] | np.uint64(1), _SEEDS[MINHASHES:]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty shingle set."""
    return np.array([(shingles * a + b).min() for a, b in zip(_FACTORS, _OFFSETS)])


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def signatures(docs: DataFrame, words: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, set_hash, minhashes`` of every text.

    ``set_hash`` is equal for equal shingle sets; both it and ``minhashes`` are
    null for a text without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mins = [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), words)
                sizes.append(len(shingles))
                if len(shingles):
                    sums.append(f"{int(shingles.sum()):016x}{int(np.bitwise_xor.reduce(mix(shingles))):016x}")
                    mins.append(_signed(minhashes(shingles)))
                else:
                    sums.append(None)
                    mins.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.string()),
                    pa.array(mins, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "minhashes"],
            )

    schema = "doc_id long, n_shingles long, set_hash string, minhashes array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def table_keys(minhashes: Column) -> Column:
    """One key per pair of band halves, the first half from each collection."""

    def half(n: int) -> Column:
        return F.xxhash64(F.lit(n), *(F.get(minhashes, F.lit(n * HALF_WIDTH + i)) for i in range(HALF_WIDTH)))

    first = [half(n) for n in range(HALVES)]
    second = [half(n) for n in range(HALVES, 2 * HALVES)]
    return F.flatten(
        F.transform(F.array(*first), lambda a: F.transform(F.array(*second), lambda b: F.xxhash64(a, b)))
    )


def _alike(common: Column, a: Column, b: Column) -> Column:
    """Whether sets of ``a`` and ``b`` shingles with so many in common reach the similarity."""
    # ``common`` stands here once, as it may be dear to compute.
    return common * (100 + SIMILARITY_PERCENT) >= (a + b) * SIMILARITY_PERCENT


def probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    One bit of a broadcast bitmap per hashed id, 32 MB at most, spares most
    texts the shuffle of an exact join.
    """
    size = min(MOST_BITS, BITS_PER_ID * max(ids.count(), 1))

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(size)) + 1

    bitmaps = ids.groupBy(F.bitmap_bucket_number(place("id")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("id"))).alias("_bits")
    )
    bit = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (bit % 8).cast("int")) % 2 == 1
    return docs.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place("doc_id")) == F.col("_bucket")) & is_set, "left_semi")


def shingle_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``id, hubs, shingles``: the rows of ``ids`` with the full shingle sets of their documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_signed(shingle_hashes(text.as_py(), words)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hubs"), pa.array(sets, pa.list_(pa.int64()))],
                names=["id", "hubs", "shingles"],
            )

    texts = probably_in(docs.select("doc_id", "text"), ids).join(ids, F.col("doc_id") == F.col("id"))
    return texts.select("id", "hubs", "text").mapInArrow(run, "id long, hubs array<long>, shingles array<long>")


def hub_groups(classes: DataFrame) -> DataFrame:
    """``id, hub`` of every document that shares a key with others: the hubs of its keys."""
    keyed = classes.select(F.explode(table_keys(F.col("minhashes"))).alias("key"), F.col("first_id").alias("id"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = saved(keyed.join(counts.withColumnRenamed("key", "_key"), F.col("key") == F.col("_key")).drop("_key"), "shared-keys")
    weights = shared.groupBy("id").agg(F.sum("members").alias("weight")).withColumnRenamed("id", "_id")
    weighed = shared.join(weights, F.col("id") == F.col("_id")).select("key", "id", "weight")
    # Equal weights are told apart by a hash, so that one document leads many keys.
    hubs = weighed.groupBy("key").agg(
        F.max(F.struct("weight", F.xxhash64("id").alias("_mix"), "id")).getField("id").alias("hub")
    )
    return shared.join(hubs.withColumnRenamed("key", "_key"), F.col("key") == F.col("_key")).select("id", "hub").distinct().where("id != hub")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of distinct shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest ``doc_id``
    reachable over links and ``kept`` marks that document.  A text without
    words (null, empty, only white space) is linked with nothing and kept.  A
    null ``doc_id`` takes no part in linking and is its own component.
    """
    signed = reliable_checkpoint(signatures(docs, words))
    classes = reliable_checkpoint(
        signed.where("set_hash is not null and doc_id is not null")
        .groupBy("n_shingles", "set_hash")
        .agg(F.min("doc_id").alias("first_id"), F.first("minhashes").alias("minhashes"))
    )
    members = saved(hub_groups(classes), "hub-groups")
    # Sets are large, so they are made with the hubs they go to, at most one per key.  A hub also has itself.
    leads = members.select(F.col("hub").alias("id"), "hub").distinct()
    wanted = reliable_checkpoint(members.select("id", "hub").unionByName(leads).groupBy("id").agg(F.collect_list("hub").alias("hubs")))
    sets = saved(shingle_sets(wanted, docs, words), "shingle-sets")
    own = sets.select("id", "shingles", F.explode("hubs").alias("hub")).where("id != hub")
    of_hub = sets.where(F.array_contains("hubs", F.col("id"))).select(F.col("id").alias("hub"), F.col("shingles").alias("_hub"))
    common = F.size(F.array_intersect("shingles", "_hub"))
    compared = saved(
        own.join(of_hub, "hub").select(
            "id",
            "hub",
            _alike(common, F.size("shingles"), F.size("_hub")).alias("linked"),
            F.size("_hub").alias("n_hub"),
            F.array_except("_hub", "shingles").alias("lost"),
            F.array_except("shingles", "_hub").alias("gained"),
        ),
        "hub-differences",
    )
    links = compared.where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    found = connected_components(links)

    # Groups with a document that is not linked to the hub, and others it could be linked to.
    owner = F.coalesce("component", "id").alias("owner")
    owned = compared.join(found, F.col("id") == F.col("node"), "left").select(*compared.columns, owner)
    open_hubs = (
        owned.groupBy(F.col("hub").alias("_open"))
        .agg(
            F.min("owner").alias("_low"),
            F.max("owner").alias("_high"),
            F.ceil(F.count(F.when(~F.col("linked"), 1)) / UNLINKED_PER_TASK).cast("int").alias("tasks"),
        )
        .where("_low < _high")
        .select("_open", "tasks")
    )
    apart = saved(owned.join(open_hubs, F.col("hub") == F.col("_open")).drop("_open"), "open-groups")
    # The unlinked documents of a large group are dealt over tasks that each see the whole group.
    dealt = apart.where("not linked").withColumn("task", F.pmod(F.xxhash64("id"), F.col("tasks")).cast("int"))
    whole = apart.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    # An explicit number of partitions: the rows are few and small, but comparing them is work.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one, two = (
        t.select(*(F.col(c).alias(f"_{side}_{c}") for c in t.columns)).repartition(tasks, f"_{side}_hub", f"_{side}_task")
        for side, t in (("a", dealt), ("b", whole))
    )

    def size(side: str) -> Column:
        return F.col(f"_{side}_n_hub") - F.size(f"_{side}_lost") + F.size(f"_{side}_gained")

    # Sizes allow the similarity at most with this many in common.
    possible = _alike(F.least(size("a"), size("b")), size("a"), size("b"))
    both_have = (
        F.col("_a_n_hub")
        - F.size("_a_lost")
        - F.size("_b_lost")
        + F.size(F.array_intersect("_a_lost", "_b_lost"))
        + F.size(F.array_intersect("_a_gained", "_b_gained"))
    )
    more = (
        one.join(
            two,
            (F.col("_a_hub") == F.col("_b_hub"))
            & (F.col("_a_task") == F.col("_b_task"))
            & (F.col("_a_owner") != F.col("_b_owner"))
            & (F.col("_b_linked") | (F.col("_a_id") < F.col("_b_id")))
            & possible
            & _alike(both_have, size("a"), size("b")),
        ).select(F.col("_a_id").alias("a"), F.col("_b_id").alias("b"))
    )
    components = connected_components(links.unionByName(more))

    named = signed.join(
        classes.select("first_id", F.col("n_shingles").alias("_n"), F.col("set_hash").alias("_hash")),
        (F.col("set_hash") == F.col("_hash")) & (F.col("n_shingles") == F.col("_n")) & F.col("doc_id").isNotNull(),
        "left",
    ).join(components, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return named.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that represent their group, all columns kept."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    rows = docs.select(packed(docs), F.col("doc_id").alias("_own_id"))
    return unpacked(rows.join(kept, F.col("_own_id").eqNullSafe(F.col("_kept_id")), "left_semi"))
