"""Trade-in chains, persons behind customer ids and the review queue, on rows made up for these tests."""

import random
from datetime import date, timedelta

import pytest

from forecourt.operators.chains import follow_chains
from forecourt.plans.identity import resolve_customer_persons
from forecourt.plans.washout import trade_in_washout
from forecourt.sources.schemas import RAW_SCHEMAS

SALES = "transaction_id long, vehicle_id long, sale_date date, trade_in_vehicle_id long, sale_price double, sale_status string"


def test_trade_ins_are_followed_to_the_last_sale(spark):
    day = date(2024, 1, 1)
    sales = [
        (1, 10, day, 20, 1000.10, "completed"),
        (2, 20, day, 30, 1.0, "completed"),                            # the same day is not later
        (3, 20, day + timedelta(9), 30, 500.20, "completed"),
        (4, 20, day + timedelta(9), None, 1.0, "completed"),           # the same day, a higher id
        (5, 30, day + timedelta(5), None, 9.0, "completed"),           # before 30 came in
        (6, 30, day + timedelta(10), 40, 300.0, "completed"),
        (7, 11, day, 20, 0.5, "completed"),                            # names the same trade-in
        (8, 12, None, 20, 2.0, "completed"), (9, 40, None, None, 2.0, "completed"),
        (10, 50, day, 60, 2.0, "completed"), (11, 60, day + timedelta(1), None, 5.0, "completed"),
        (12, 60, day + timedelta(1), None, 5.0, "cancelled"), (13, 99, day, None, 5.0, "completed"),
    ]
    costs = [(10, 900.0), (11, 1.0), (12, 1.0), (20, 400.0), (30, 350.0), (40, 1.0), (50, 1.0), (60, None)]
    out = trade_in_washout(spark.createDataFrame(sales, SALES), spark.createDataFrame(costs, "vehicle_id long, cost double"))
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == {
        1: (100.1, 3, 6, 150.3, 40), 2: (-399.0, 2, 5, -740.0, None), 3: (100.2, 2, 6, 50.2, 40), 4: (-399.0, 1, 4, -399.0, None),
        5: (-341.0, 1, 5, -341.0, None), 6: (-50.0, 1, 6, -50.0, 40), 7: (-0.5, 3, 6, 49.7, 40), 8: (1.0, 1, 8, 1.0, 20),
        9: (1.0, 1, 9, 1.0, None), 10: (1.0, 2, 11, None, None), 11: (None, 1, 11, None, None), 13: (None, 1, 13, None, None)}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    from forecourt.operators import chains

    checkpoint = chains.reliable_checkpoint
    monkeypatch.setattr(chains, "reliable_checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    rows = spark.range(1000).selectExpr("id", "nullif(id + 1, 1000) as next", "id as amount")
    out = {r["id"]: tuple(r)[1:] for r in follow_chains(rows, "id", "next", ["amount"]).collect()}
    assert out == {i: (999, 1000 - i, sum(range(i, 1000))) for i in range(1000)}
    assert len(rounds) <= 12


def test_merging_chains_and_a_circle(spark):
    rng = random.Random(3)
    following = {i: rng.choice([None, *range(i + 1, 60), 99]) if i < 59 else None for i in range(60)}
    rows = spark.createDataFrame(list(following.items()), "id long, next long")
    for id_, last, steps in follow_chains(rows, "id", "next", []).collect():
        chain = [id_]
        while following[chain[-1]] in following and following[chain[-1]] is not None:
            chain.append(following[chain[-1]])
        assert (last, steps) == (chain[-1], len(chain))
    with pytest.raises(ValueError):
        follow_chains(spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "id long, next long"), "id", "next", [])


def test_persons_and_households(spark):
    def customer(id_, first, last, email=None, phone=None, address=None, city=None, zip_=None, born="1980-02-01"):
        return (id_, first, last, email, phone, address, city, None, zip_, born, None)

    rows = [
        customer(1, "Robert", "Näf", phone="(555) 010-2000"),
        customer(2, " bob ", "NÄF", phone="555-010-2000", email="b@example.test"),
        customer(3, "BOB", "näf", email=" B@EXAMPLE.TEST", born="02/01/1980"),
        customer(4, "Rita", "Näf", phone="555-010-2000"),                       # lives with 1
        customer(5, "Robert", "Näf", phone="555-010-2000", born="2001-02-01"),   # their son
        customer(6, "Robert", "Naf", phone="555-010-2000"),                      # accents matter
        customer(7, "Ann", "Lee", address="1 Elm St", city="Ames", zip_="50010"),
        customer(8, "Ann", "Lee", address="1 Elm St", city="Ames", zip_="50010"),
        customer(9, "Ann", "Lee", address="1 Elm St", city="Ames"),
        customer(10, "Ann", "Lee", address="1 Elm St", city="Ames"),
        customer(11, "", "Lee", phone="555-010-2001"), customer(12, "", "Lee", phone="555-010-2001"),
        customer(13, "Jo", "Lee", phone="n/a", email=""), customer(14, "Jo", "Lee", phone="n/a", email=""),
        customer(15, "Jo", "Ray", phone="555-010-2002", born="02/30/1980"), customer(16, "Jo", "Ray", phone="555-010-2002", born="02/30/1980"),
    ]
    out = resolve_customer_persons(spark.createDataFrame(rows, RAW_SCHEMAS["raw_customers"]))
    groups = {r["customer_id"]: (r["person_id"], r["customer_count"]) for r in out.collect()}
    assert groups == {i: (i, 1) for i in range(1, 17)} | {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 2), 8: (7, 2)}
