import math

from forecourt import jobs
from forecourt.operators.graph import connected_components
from forecourt.plans.identity import customer_identity_clusters


def test_approx_distinct_customers_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {(r.sale_month, r.dealership_id): r.estimated_customers
           for r in jobs.approx_distinct_customers_by_month(spark, root).collect()}
    fct = jobs.fct_sales_transactions(spark, root)
    exact = {}
    for r in fct.where("sale_status = 'completed'").collect():
        key = (r.sale_date.replace(day=1), r.dealership_id)
        exact.setdefault(key, set()).add(r.customer_id)
    assert set(est) == set(exact)
    for key, ids in exact.items():
        n = len({i for i in ids if i is not None})
        if n < 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.dealership_id: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    values = {}
    for r in jobs.fct_service_orders(spark, root).where("status = 'completed'").collect():
        values.setdefault(r.dealership_id, []).append(r.total_amount)
    assert set(got) == set(values)
    for d, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[d].orders == n
        for q, v in [(0.5, got[d].p50), (0.9, got[d].p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (d, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (d, q)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    # made up for the test: chains, a hot shared value and isolated nodes
    members = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (3, "z"), (4, "z"), (7, "w"), (8, "w")]
    members += [(i, "hot") for i in range(100, 160)] + [(159, "tail"), (200, "tail")]
    nodes = sorted({n for n, _ in members} | {5, 6})
    got = {r.n: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "n long"), "n",
        spark.createDataFrame(members, "n long, k string"), "k").collect()}
    by_key = {}
    for n, k in members:
        by_key.setdefault(k, []).append(n)
    pairs = [(v[0], x) for v in by_key.values() for x in v[1:]]
    assert got == _union_find(pairs, nodes)


def test_identity_clusters_follow_phone_email_and_address(spark):
    # made-up customers: 1-2 share a phone, 2-3 an email, 3-4 a full address; 5 has blanks only
    cols = "customer_id long, phone string, email string, address string, city string, zip string"
    rows = [
        (1, "5550100001", "a@example.test", "1 Elm", "Springfield", "62701"),
        (2, "5550100001", "b@example.test", None, "Springfield", "62701"),
        (3, "5550100003", "b@example.test", "9 Oak", "Shelby", "62702"),
        (4, "5550100004", None, "9 Oak", "Shelby", "62702"),
        (5, "", "", "9 Oak", None, "62702"),
        (6, "", "", "9 Oak", None, "62702"),
    ]
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(spark.createDataFrame(rows, cols)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_previous_in_sequence_matches_a_plain_window(spark):
    from datetime import datetime

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from forecourt.operators.sequence import previous_in_sequence

    # made up for the test: one hot key over many months, ties in time, a NULL time and a lone key
    rows = [(1, i, datetime(2023 + (i % 3), 1 + (i % 12), 1 + (i % 27), i % 24), 1000 - i) for i in range(300)]
    rows += [(1, 900, datetime(2023, 1, 1, 0), 5), (1, 901, None, 7), (2, 950, datetime(2024, 5, 5), 10)]
    df = spark.createDataFrame(rows, "k long, id long, t timestamp_ntz, v int")
    got = previous_in_sequence(df, "k", ["t", "id"], {"id": "prev_id", "v": "prev_v"},
                               F.trunc(F.col("t").cast("date"), "month"))
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    want = df.select("*", F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_sums_match_a_plain_window(spark):
    from datetime import datetime

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from forecourt.operators.sequence import running_sums

    # made up for the test: a hot key spread over months and a second key
    rows = [(1, i, datetime(2023 + (i % 2), 1 + (i % 12), 1 + (i % 20)), i % 3) for i in range(200)]
    rows += [(2, 500, datetime(2024, 1, 1), 4), (2, 501, datetime(2024, 3, 1), 6)]
    df = spark.createDataFrame(rows, "k long, id long, t timestamp_ntz, v int")
    got = running_sums(df, "k", ["t", "id"], {"v": "run_v"}, F.trunc(F.col("t").cast("date"), "month"))
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.sum("v").over(w).alias("run_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
