"""Staged vehicles and the vehicle dimension, on rows written by hand; all are made up."""

from datetime import date

from forecourt.plans.marts import dim_vehicles
from forecourt.plans.staging import stg_vehicles
from forecourt.sources.schemas import RAW_SCHEMAS


def vehicle(id_, vin, make="Kia", mileage="10", acquired="2024-01-02", price=9.0, cost=5.0, status="in_stock", title="clean", place=1):
    return (id_, vin, make, "Rio", 2020, "LX", "red", mileage, "used", acquired, price, cost, status, title, place)


def test_staged_vehicles(spark):
    rows = [
        vehicle(5, "A", status="sold"), vehicle(3, "A", mileage="99"),               # one entry, typed in twice
        vehicle(4, "A", make="kia"), vehicle(6, "A", acquired=None), vehicle(7, "A", acquired=None, price=1.0),
        vehicle(8, "B", make="toyata", mileage="45,231 mi", title=" Salvage "), vehicle(9, "C", make=" TOYOTA", mileage=None, title=""),
        vehicle(10, "D", make="land ROVER", title=None), vehicle(11, None, make=None), vehicle(12, None, make=None),
    ]
    out = stg_vehicles(spark.createDataFrame(rows, RAW_SCHEMAS["raw_vehicles"]))
    assert {r["vehicle_id"]: (r["make"], r["mileage"], r["title_status"], r["acquisition_date"]) for r in out.collect()} == {
        3: ("Kia", 99, "clean", date(2024, 1, 2)), 4: ("Kia", 10, "clean", date(2024, 1, 2)), 6: ("Kia", 10, "clean", None),
        8: ("Toyota", 45231, "salvage", date(2024, 1, 2)), 9: ("Toyota", None, None, date(2024, 1, 2)),
        10: ("Land rover", 10, None, date(2024, 1, 2)), 11: (None, 10, "clean", date(2024, 1, 2))}


def test_vehicle_dimension(spark):
    rows = [
        vehicle(1, "A"), vehicle(2, "A", place=2, status="sold"), vehicle(3, "B", status="sold", cost=9.5), vehicle(4, None, cost=0.0, price=None),
        vehicle(5, None, place=2, cost=None), vehicle(6, "C", status=None, price=5.0),
    ]
    sales = spark.createDataFrame([(1, "completed"), (3, "cancelled"), (6, "pending"), (None, "completed")], "vehicle_id long, sale_status string")
    out = dim_vehicles(stg_vehicles(spark.createDataFrame(rows, RAW_SCHEMAS["raw_vehicles"])), sales)
    found = {r["vehicle_id"]: (r["status"], r["recorded_status_raw"], r["status_matches"], r["is_valid_pricing"], r["is_duplicate_vin"])
             for r in out.collect()}
    assert {k: (v[1], v[3], v[4]) for k, v in found.items()} == {
        1: ("in_stock", True, True), 2: ("sold", True, True), 3: ("sold", False, False), 4: ("in_stock", False, True),
        5: ("in_stock", None, True), 6: (None, True, False)}
    assert found[1][0] == "sold" and found[1][2] is False and found[3][0] != "sold" and found[3][2] is False
