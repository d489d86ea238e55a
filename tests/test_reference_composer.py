from forecourt.plans.reference_sql import available, reference_sql


def test_dependencies_come_before_their_users():
    sql = reference_sql("mart_service_revenue")
    order = [sql.index(f"{name} as (") for name in
             ["stg_technicians", "dim_technicians", "stg_service_orders", "fct_service_line_items", "fct_service_orders"]]
    assert order == sorted(order)
    assert sql.startswith("with ")


def test_raw_only_queries_need_no_prefix_and_as_of_is_filled():
    assert not reference_sql("raw_phone_sample").startswith("with ")
    assert "{as_of}" not in reference_sql("stg_customers")
    assert "2026-01-01" in reference_sql("stg_customers")
    assert len(available()) >= 58
