"""Small hand-built raw tables for scenario tests. All names, ids and amounts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.sources.schemas import RAW_SCHEMAS


def raw_tables(spark: SparkSession, **rows) -> dict:
    """Every raw table, empty unless rows are given (as tuples in schema order)."""
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in RAW_SCHEMAS.items()}


def service_chain(spark: SparkSession, payments=()):
    """Three completed March 2024 orders at dealership 1; technician 1 and part 7 exist."""
    return raw_tables(
        spark,
        raw_dealerships=[(1, "North Lot", "1 Main St", "Springfield", "IL", "62701", "555-010-0001", "Central")],
        raw_technicians=[(1, 1, "Tess", "Tech", "master", "2020-01-01")],
        raw_parts=[(7, "oil 0007", "Oil Filter", "filters", 4.0, 9.0, 10, 1)],
        raw_service_orders=[
            (1, "10", 1, 1, 1, "2024-03-01 09:00:00", "2024-03-01 17:00:00", 1000, "completed", 75.0),
            (2, "", 1, 1, 1, "2024-03-02 09:00:00", "2024-03-02 12:00:00", 1200, "completed", 40.0),
            (3, None, 1, 999, 1, "2024-03-03 09:00:00", "2024-03-03 10:00:00", 900, "completed", 10.0),
        ],
        raw_service_line_items=[
            (11, 1, "7", "Part", "filter", 2, 50.0, 105.0),
            (12, 1, "999", " part", "unknown part", -1, 30.0, -30.0),
            (31, 3, "", "LABOR", "labour", 1, 10.0, 10.0),
        ],
        raw_payments=list(payments),
    )


def customers_and_sales(spark: SparkSession):
    """Customer 2 re-enters customer 1; customer 3 differs from 1 only in phone format."""
    person = ("Ana", "Lopez", "ana@example.test")
    place = ("1 Elm St", "Springfield", "IL", "62701", "03/05/1990", "2022-01-01 00:00:00")
    return raw_tables(
        spark,
        raw_dealerships=[(1, "North Lot", "1 Main St", "Springfield", "IL", "62701", "555-010-0001", "Central")],
        raw_salespeople=[(5, 1, "Sam", "Seller", "sam@example.test", "555-010-0005", "2019-05-01")],
        raw_customers=[
            (1, *person, "(555) 010-2000", *place),
            (2, *person, "(555) 010-2000", *place),
            (3, *person, "555-010-2000", *place),
        ],
        raw_vehicles=[
            (10, "VIN00000000000010", "Toyota", "Corolla", 2020, "LE", "Blue", "45,231 mi", "used", "2024-01-01",
             1000.0, 800.0, "in_stock", "clean", 1),
            (11, "VIN00000000000011", "Honda", "Civic", 2021, "EX", "Red", "12000", "used", "2024-01-01",
             900.0, 700.0, "in_stock", "Clean ", 1),
        ],
        raw_sales_transactions=[
            (100, 10, 1, 5, 1, "2024-03-10", -5.0, None, "cash", "completed"),
            (101, 10, 1, 5, 1, "2024-03-10", 900.0, "999", "Cash ", "completed"),
            (102, 10, 1, 5, 1, "2024-03-10", 950.0, "", "cash", "completed"),
            (103, 11, 2, 5, 1, "2024-03-10", 800.0, None, "leasee", "completed"),
        ],
    )
