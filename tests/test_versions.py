"""Clean-up of table versions and comparison of builds."""

from forecourt.plans.compare import changed_rows, differing_slots, rows_at
from forecourt.sources import TableStore, new_run_id


def test_only_the_published_version_stays(spark, scratch_dir):
    store, elsewhere = TableStore(spark, f"{scratch_dir}/a"), TableStore(spark, f"{scratch_dir}/ab")
    elsewhere.write("t", spark.range(9), "kept")
    for n in (5, 7):
        run_id = new_run_id()
        store.write("t", spark.range(n), run_id)
        store.publish(run_id, {"t": n})
    store.write("t", spark.range(100), "abandoned")
    assert store.stored_rows("t") == 112
    assert len(store.remove_replaced()) == 2
    assert store.stored_rows("t") == store.read("t").count() == 7
    assert store.remove_replaced() == [] and elsewhere.stored_rows("t") == 9


def test_changes_between_builds(spark):
    schema = "k int, j int, v string"
    old = spark.createDataFrame([(1, None, "a"), (2, 1, None), (3, 1, "x"), (4, 1, "same"), (5, 1, None)], schema)
    new = spark.createDataFrame([(1, None, "A"), (2, 1, "b"), (None, 1, "new"), (4, 1, "same"), (5, 1, None)], schema)
    out = {r["k"]: (r["change"], r["before"] and r["before"]["v"], r["after"] and r["after"]["v"])
           for r in changed_rows(old, new, ["k", "j"]).collect()}
    assert out == {1: ("changed", "a", "A"), 2: ("changed", None, "b"), 3: ("removed", "x", None), None: ("added", None, "new")}
    assert changed_rows(new, new, ["k", "j"]).count() == 0


def test_only_rows_that_differ_are_compared_whole(spark):
    old = spark.range(1000).selectExpr("id k", "if(id = 7, null, 'a') v", "if(id = 7, 'a', null) w")
    new = spark.range(1, 1001).selectExpr("id k", "if(id = 8, 'b', 'a') v", "string(null) w")
    slots = differing_slots(old, new, ["k"])
    left = [rows_at(df, ["k"], slots) for df in (old, new)]
    assert [sorted(r["k"] for r in df.collect()) for df in left] == [[0, 7, 8], [7, 8, 1000]]
    assert {(r["k"], r["change"]) for r in changed_rows(*left, ["k"]).collect()} == {
        (0, "removed"), (7, "changed"), (8, "changed"), (1000, "added")}
    twice = new.unionByName(new)
    assert differing_slots(twice, twice, ["k"]).count() == 0 and rows_at(new, ["k"], differing_slots(old, twice, ["k"])).count() == 1000
