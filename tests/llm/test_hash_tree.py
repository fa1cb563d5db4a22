from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chronodim.llm.hash_tree import Leaf, assign_shards, even_tree, place, with_new_region

TREE = even_tree(2, 3, 2)


def _placed(spark, tree, n=20_000):
    return [r.s for r in spark.range(n).select(place(F.col("id"), tree).alias("s"), "id").orderBy("id").collect()]


def test_shards_receive_keys_by_weight(spark):
    tree = [Leaf(0, 0, 0, 1), Leaf(0, 0, 1, 3), Leaf(1, 1, 2, 4), Leaf(1, 2, 3, 0)]
    count = Counter(_placed(spark, tree))
    assert set(count) == {0, 1, 2}
    for shard, share in ((0, 1 / 8), (1, 3 / 8), (2, 1 / 2)):
        assert abs(count[shard] / 20_000 - share) < 0.02


def test_a_new_region_takes_keys_only_into_itself(spark):
    before, after = _placed(spark, TREE), _placed(spark, with_new_region(TREE))
    moved = [b for a, b in zip(before, after) if a != b]
    assert set(moved) == {12}
    assert abs(len(moved) / 20_000 - 1 / 13) < 0.02


def test_a_heavier_shard_moves_keys_only_into_its_region(spark):
    heavier = [Leaf(t.region, t.rack, t.shard, 3 if t.shard == 7 else 1) for t in TREE]
    for a, b in zip(_placed(spark, TREE), _placed(spark, heavier)):
        assert a == b or b >= 6


def test_slots_count_without_gaps(spark, documents):
    doubled = documents.union(documents).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    placed = assign_shards(doubled, "doc_id", TREE, with_new_region(TREE), rows_per_run=2)
    assert placed.columns == ["doc_id", "text", "source", "size", "row", "a.b", "shard", "slot", "grown_shard"]
    slots, shards = defaultdict(list), defaultdict(set)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
        assert r.grown_shard in (r.shard, 12)
    assert sum(map(len, slots.values())) == 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_empty_table(no_documents):
    assert assign_shards(no_documents, "doc_id", TREE).collect() == []
