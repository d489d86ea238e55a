"""Best-fit-decreasing packing and the sharding of documents."""

from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.sharding import CapacityTree, assign_shards, best_fit_decreasing, pack_into


@given(st.lists(st.integers(0, 100)), st.integers(0, 100))
def test_tree_finds_the_smallest_member_that_fits(members, value):
    tree = CapacityTree(100)
    for m in members:
        tree.add(m)
    assert tree.ceiling(value) == min((m for m in members if m >= value), default=None)


@given(st.lists(st.integers(1, 50)), st.integers(1, 60))
def test_best_fit_equals_a_plain_search(sizes, capacity):
    bins = []
    for s in sorted(sizes, reverse=True):
        fits = [b for b in bins if sum(b) + s <= capacity]
        if fits:
            max(fits, key=sum).append(s)
        else:
            bins.append([s])
    packed = best_fit_decreasing(dict(enumerate(sizes)), capacity)
    assert sorted(i for b in packed for i in b) == list(range(len(sizes)))
    assert Counter(sum(sizes[i] for i in b) for b in packed) == Counter(map(sum, bins))


def test_pack_into_gives_the_number_of_bins():
    assert len(pack_into({}, 4)) == 4
    packed = pack_into({i: 1 + i % 7 for i in range(100)}, 8)
    sums = [sum(1 + i % 7 for i in b) for b in packed]
    assert len(packed) == 8 and max(sums) - min(sums) <= 8


def test_shards(spark):
    rows = [(i, f"text {i} " * (1 + i % 50), "x") for i in range(3000)]
    rows += [(5000 + i, "copy " * 20, None) for i in range(400)] + [(6000, None, None), (6001, None, None), (6002, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    out = assign_shards(docs, 4).collect()
    assert len(out) == len(rows)
    by_text, slots, size = defaultdict(set), defaultdict(list), Counter()
    for r in out:
        by_text[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
        assert r["size"] == len((r["text"] or "").encode()) + 1
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(size) == [0, 1, 2, 3] and max(size.values()) < 1.02 * min(size.values())


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", 7)] * 5 + [(None, "b", 7)], "doc_id long, text string, group int")
    docs = docs.selectExpr("*", "7 as cell", "7 as row", "7 as shared_shard", "7 as `n`")
    assert sorted(r["slot"] for r in assign_shards(docs.where("text = 'a'"), 3).collect()) == list(range(5))
    out = assign_shards(docs, 3)
    assert set(docs.columns) < set(out.columns) and [r["group"] + r["cell"] + r["row"] + r["n"] for r in out.collect()] == [28] * 6
    assert assign_shards(docs.limit(0), 3).count() == 0
