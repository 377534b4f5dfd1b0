"""Plan properties: no Cartesian products, nested-loop joins or Python evaluation."""

import re

import pytest

from dealerlake import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    "silver_customer", "silver_material", "silver_equipment", "silver_sales_order", "silver_billing",
    "silver_receivable", "gold_customer", "gold_item", "gold_order", "gold_order_item", "gold_invoice",
    "gold_invoice_item", "gold_receivable", "gold_sales_census", "changed_objects", "billing_change_refresh",
    "cancellation_refresh", "late_clearing_refresh", "apply_customer_changes", "incremental_replay_check",
    "grain_check", "raw_value_profile", "row_counts", "gold_contract_check", "equipment_match_rate",
    "unmatched_machine_lines", "shared_batch_equipment", "seller_conflicts", "dated_address_join",
    "seller_directory", "extract_billing", "extract_sales_order", "receivable_aging",
]


@pytest.fixture(autouse=True)
def unstored(monkeypatch):
    """Jobs return the plan that computes their table, not the one that reads it back."""
    monkeypatch.setattr(jobs, "publish", lambda df, *_, **__: df)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_forbidden_operators(spark, sf001, capsys, name):
    getattr(jobs, name)(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_census_reads_only_needed_columns(spark, sf001, capsys):
    jobs.gold_sales_census(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    vbrp_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "charg" in line]
    assert vbrp_schemas and all("vgbel" not in s and "lgort" not in s for s in vbrp_schemas)
    assert "Window" not in plan


def test_orders_are_read_once(spark, sf001, capsys):
    jobs.gold_order(spark, sf001).explain(mode="formatted")
    places = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Location")]
    assert [sum(f"/{t}.parquet" in line for line in places) for t in ("vbak", "vbap")] == [1, 1]


def test_replay_check_shuffles_documents_by_number_only(spark, sf001, capsys):
    jobs.incremental_replay_check(spark, sf001).explain()
    deals = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert deals and all(re.fullmatch(r"vbeln#\d+", columns) for columns in deals)


def test_streamed_invoices_are_read_in_one_shuffle_by_number(spark, odd, capsys):
    jobs.billing_stream_load(spark, odd).explain()
    deals = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert len(deals) == 1 and re.fullmatch(r"vbeln#\d+", deals[0])


def test_census_looks_up_names_after_units(spark, sf001, capsys):
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.gold_sales_census(spark, sf001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    last = re.search(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)[1]
    assert last.count("__k") == 1  # units are found by two keys, customers by one
