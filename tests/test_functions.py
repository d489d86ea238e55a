from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.plans.staging import FINANCING_FIXES, LEAD_CHANNEL_FIXES, MAKE_ALIASES

AS_OF = date(2026, 1, 1)


def apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_phone(spark):
    got = apply(spark, fx.clean_phone, ["(663) 193-1491", "+1 498.776.9453", "107-991-1838", "25551234567", "n/a", None])
    assert got == ["6631931491", "4987769453", "1079911838", "25551234567", "", None]


def test_clean_state(spark):
    assert apply(spark, fx.clean_state, ["illinois ", "tx", "New York", "Ohio", "california ", None]) == [
        "IL", "TX", "NY", "OHIO", "CA", None]


def test_title_case(spark):
    assert apply(spark, fx.title_case, [" HONDA", "land rover", "", None]) == ["Honda", "Land rover", "", None]


def test_clean_email(spark):
    assert apply(spark, fx.clean_email, [" A@B.com", "", " ", None]) == ["a@b.com", None, "", None]


def test_is_valid_email(spark):
    got = apply(spark, fx.is_valid_email, ["a@b.com", "a@@b.com", "ab.com", "a@b", " a@b.com", "", None, "a@b.com\n"])
    assert got == [True, False, False, False, False, False, False, False]


def test_parse_date(spark):
    got = apply(spark, fx.parse_date, ["03/05/1990", "3/5/1990", "1990-03-05", "02/30/1990", "3/5/90", None])
    assert got == [date(1990, 3, 5)] * 3 + [None, None, None]


def test_plausible_age(spark):
    got = apply(spark, lambda c: fx.is_plausible_age(c, AS_OF),
                [date(2010, 12, 31), date(2011, 1, 1), date(1926, 1, 1), date(1925, 12, 31), None], "date")
    assert got == [True, False, True, False, None]


def test_normalize_category(spark):
    assert apply(spark, lambda c: fx.normalize_category(c, LEAD_CHANNEL_FIXES), ["Referal", "WEB "]) == [
        "referral", "web"]
    assert apply(spark, lambda c: fx.normalize_category(c, FINANCING_FIXES), ["leasee", "financing"]) == [
        "lease", "financing"]
    assert apply(spark, lambda c: fx.normalize_category(c, blank_to_null=True), [" ", "Clean "]) == [None, "clean"]


def test_canonical_make(spark):
    got = apply(spark, lambda c: fx.canonical_name(c, MAKE_ALIASES), ["TOYATA", "toyata ", "Tayota", "BMW"])
    assert got == ["Toyota", "Toyata", "Tayota", "Bmw"]


def test_extract_integer(spark):
    assert apply(spark, fx.extract_integer, ["45,231 mi", "-12.5", None]) == [45231, 125, None]
    with pytest.raises(Exception):
        apply(spark, fx.extract_integer, ["unknown"])


def test_clean_part_number_is_idempotent(spark):
    got = apply(spark, fx.clean_part_number, ["abc0014", "ABC 0006", "a1-b2", "BRK-0012", None])
    assert got == ["ABC-0014", "ABC-0006", "A1B2", "BRK-0012", None]
    again = apply(spark, fx.clean_part_number, got[:-1])
    assert again == got[:-1]


def test_nullable_id(spark):
    assert apply(spark, fx.nullable_id, ["50001", "", None]) == [50001, None, None]
    with pytest.raises(Exception):
        apply(spark, fx.nullable_id, ["x"])


def test_lenient_timestamp(spark):
    got = apply(spark, fx.to_timestamp_lenient, ["2024-03-01 10:00:00.123456", "", "soon", "2024-03", "pending", None])
    assert got == [datetime(2024, 3, 1, 10, 0, 0, 123456), None, None, None, None, None]


def test_round_money_half_away_from_zero(spark):
    assert apply(spark, fx.round_money, [1.005, 2.675, -0.125], "double") == [1.01, 2.68, -0.13]


def test_pricing_three_valued(spark):
    df = spark.createDataFrame([(10.0, 10.0), (10.0, 9.0), (0.0, 5.0), (None, 5.0), (None, -1.0)], "c double, p double")
    got = [r[0] for r in df.select(fx.is_valid_pricing("c", "p")).collect()]
    assert got == [True, False, False, None, False]


def test_correct_status(spark):
    df = spark.createDataFrame([("pending", True), ("sold", False), ("sold", True), ("pending", False), (None, True)],
                               "s string, h boolean")
    status, matches = fx.correct_status(F.col("s"), F.col("h"))
    got = [tuple(r) for r in df.select(status, matches).collect()]
    assert got == [("sold", False), ("in_stock", False), ("sold", True), ("pending", True), ("sold", None)]


def test_cleaning_is_idempotent(spark):
    for fn, values in [(fx.clean_phone, ["(663) 193-1491", "+1 498.776.9453"]),
                       (fx.clean_state, ["illinois ", "Ohio"]),
                       (fx.title_case, [" HONDA"])]:
        once = apply(spark, fn, values)
        assert apply(spark, fn, once) == once


def test_round_money_does_not_round_twice(spark):
    assert apply(spark, fx.round_money, [1.0049999999, 123456.785, -2.5e-3], "double") == [1.0, 123456.79, -0.0]


def test_strict_dates_and_times(spark):
    assert apply(spark, fx.to_date, ["2024-03-05", None]) == [date(2024, 3, 5), None]
    assert apply(spark, fx.to_timestamp, ["2024-03-05 10:11:12", "2024-03-05", None]) == [
        datetime(2024, 3, 5, 10, 11, 12), datetime(2024, 3, 5), None]
    for bad in ["2024", "2024-3-5", "2024-02-30", "05/03/2024"]:
        with pytest.raises(Exception):
            apply(spark, fx.to_date, [bad])
    for bad in ["2024-03", "soon", "2024-03-05 25:00:00"]:
        with pytest.raises(Exception):
            apply(spark, fx.to_timestamp, [bad])


def test_type_validation_flags_what_staging_rejects(spark):
    from forecourt.plans.review import raw_type_validation
    from scenario import raw_tables

    # made-up rows: one good and one bad value per checked column
    raw = raw_tables(spark,
                     raw_salespeople=[(1, 1, "A", "B", None, None, "2020-01-01"), (2, 1, "A", "B", None, None, "2020")],
                     raw_vehicles=[(1, None, None, None, None, None, None, "12 mi", None, "2024-01-01", None, None, None,
                                    None, None),
                                   (2, None, None, None, None, None, None, "n/a", None, "2024-1-1", None, None, None,
                                    None, None)],
                     raw_leads=[(1, "", None, None, "2024-01-01 10:00:00", None), (2, "x1", None, None, "2024-01", None)])
    got = sorted((r.table_name, r.record_id, r.column_name) for r in raw_type_validation(raw).collect())
    assert got == [("raw_leads", 2, "created_at"), ("raw_leads", 2, "customer_id"),
                   ("raw_salespeople", 2, "hire_date"), ("raw_vehicles", 2, "acquisition_date"),
                   ("raw_vehicles", 2, "mileage")]
