from datetime import date, datetime

from pyspark.sql import functions as F

from forecourt.operators import (
    assign_canonical_id,
    cascade_drop,
    dedupe_keep_first,
    drop_orphans,
    duplicate_keys,
    find_orphans,
    flag_duplicates,
    flag_exists,
    join_violations,
    null_orphans,
    preview,
    reconcile_totals,
    recompute_total,
    repair_interval,
    repeated_hashes,
    resolve_polymorphic,
    treat_repeated,
)
from forecourt.quality import check_no_future_date, check_positive_value, check_valid_phone_format, run_checks


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_orphan_handling(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 10)], "id long, fk long")
    parent = spark.createDataFrame([(10,), (10,)], "pk long")
    assert rows(drop_orphans(child, "fk", parent, "pk"), "id") == [(1,), (4,)]
    assert rows(find_orphans(child, "fk", parent, "pk"), "id") == [(2,), (3,)]
    assert rows(null_orphans(child, "fk", parent, "pk"), "id", "fk") == [(1, 10), (2, None), (3, None), (4, 10)]
    assert rows(flag_exists(child, "fk", parent, "pk", "has"), "id", "has") == [
        (1, True), (2, False), (3, False), (4, True)]


def test_cascade_drop(spark):
    lines = spark.createDataFrame([(1, 100), (2, 200), (3, 300)], "line long, order_id long")
    orders = spark.createDataFrame([(100, 7), (200, 8)], "order_id long, tech long")
    techs = spark.createDataFrame([(7,)], "tech long")
    assert rows(cascade_drop(lines, "order_id", orders, "order_id", "tech", techs, "tech"), "line") == [(1,)]


def test_dedupe_and_duplicate_groups(spark):
    df = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, "b", "x"), (4, None, None), (5, None, None)],
                               "id long, k1 string, k2 string")
    assert rows(dedupe_keep_first(df, ["k1", "k2"], ["id"]), "id") == [(1,), (2,), (4,)]
    linked = assign_canonical_id(df, "id", ["k1", "k2"], "canon", "dup")
    assert rows(linked, "id", "canon", "dup") == [(1, 1, True), (2, 2, False), (3, 1, True), (4, 4, True),
                                                  (5, 4, True)]
    assert rows(flag_duplicates(df, ["k2"], "shared"), "id", "shared") == [
        (1, True), (2, False), (3, True), (4, True), (5, True)]
    assert rows(duplicate_keys(df, ["k1"]), "k1", "count") == [("a", 2), (None, 2)]


def test_polymorphic_lookup(spark):
    pays = spark.createDataFrame([("sale", 1), ("service", 1), ("Sale", 1), ("sale", 9), (None, 1)],
                                 "t string, ref long")
    sales = spark.createDataFrame([(1, 100.0)], "id long, price double")
    orders = spark.createDataFrame([(1, 20.0)], "id long, total double")
    out = resolve_polymorphic(pays, "t", "ref", {"sale": (sales, "id", "price"), "service": (orders, "id", "total")},
                              "value")
    assert rows(out, "t", "ref", "value") == sorted(
        [("sale", 1, 100.0), ("service", 1, 20.0), ("Sale", 1, None), ("sale", 9, None), (None, 1, None)], key=str)


def test_reconcile_and_recompute(spark):
    header = spark.createDataFrame([(1, 10.0), (2, 5.0), (3, None)], "k long, total double")
    detail = spark.createDataFrame([(1, 4.0, True), (1, 6.01, False), (3, 1.0, True)],
                                   "k long, amount double, ok boolean")
    left = reconcile_totals(header, detail, "k", "total", "amount")
    assert rows(left, "k", "calculated_total", "total_variance", "totals_reconcile") == [
        (1, 10.01, -0.01, True), (2, 0.0, 5.0, False), (3, 1.0, None, None)]
    inner = reconcile_totals(header, detail, "k", "total", "amount", how="inner")
    assert rows(inner, "k") == [(1,), (3,)]
    out = recompute_total(header, detail, "k", "amount", F.col("ok"), "total", "total_raw")
    assert out.columns == ["k", "total", "total_raw"]
    assert rows(out, "k", "total", "total_raw") == [(1, 4.0, 10.0), (2, 0.0, 5.0), (3, 1.0, None)]


def test_repair_interval(spark):
    df = spark.createDataFrame([(1, datetime(2024, 1, 2), datetime(2024, 1, 1)),
                                (2, datetime(2024, 1, 1), datetime(2024, 1, 1)),
                                (3, datetime(2024, 1, 1), None)], "id long, s timestamp_ntz, e timestamp_ntz")
    out = repair_interval(df, "s", "e", "bad")
    assert rows(out, "id", "e", "bad") == [(1, None, True), (2, datetime(2024, 1, 1), False), (3, None, None)]


def test_join_violations_and_preview(spark):
    sales = spark.createDataFrame([(1, 10, date(2024, 1, 1)), (2, 10, date(2024, 3, 1))], "id long, v long, d date")
    vehicles = spark.createDataFrame([(10, date(2024, 2, 1))], "v long, acquired date")
    assert rows(join_violations(sales, vehicles, "v", F.col("d") < F.col("acquired")), "id") == [(1,)]
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "s string")
    assert [r.s for r in preview(df, 3, ["s"]).collect()] == ["B", "a", "b"]


def test_row_checks(spark):
    df = spark.createDataFrame([(1, 5.0, "5550100001", date(2025, 12, 31)), (2, 0.0, "555", date(2026, 1, 1)),
                                (3, None, None, date(2026, 1, 2)), (4, -1.0, "55501000011", None)],
                               "id long, price double, phone string, d date")
    report = {r.check_name.split("_t_")[0]: r.failures for r in run_checks([
        check_positive_value(df, "price", "t"),
        check_valid_phone_format(df, "phone", "t"),
        check_no_future_date(df, "d", date(2026, 1, 1), "t"),
    ]).collect()}
    assert report == {"positive_value": 2, "valid_phone_format": 2, "no_future_date": 1}


def test_only_rows_with_repeated_keys_are_treated_together(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, None, "x"), (4, None, "x"), (5, "b", None), (6, None, None), (6, "c", "y")]
    df, keys, given = spark.createDataFrame(rows, "id long, k string, l string"), ["k", "l"], []

    def link(part):
        given.append(sorted(r.id for r in part.collect()))
        return assign_canonical_id(part, "id", keys)

    alone = {"canonical_id": F.col("id"), "is_likely_duplicate": F.lit(False)}
    got = treat_repeated(df, keys, repeated_hashes(df, keys), link, alone)
    whole = treat_repeated(df, keys, None, link)
    assert given == [[1, 2, 3, 4], [1, 2, 3, 4, 5, 6, 6]]
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
