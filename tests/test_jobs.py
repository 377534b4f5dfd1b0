"""Jobs without reference SQL, checked by their laws on the given tables."""

import json
import tempfile
from datetime import date

import pytest

from dealerlake import jobs
from dealerlake.plans.silver import silver_material
from dealerlake.settings import RunSettings
from dealerlake.sources.landing import Landing


def test_golden_diff_finds_no_difference(spark, odd):
    assert jobs.golden_diff(spark, odd).count() == 0


def test_payload_round_trip_is_exact(spark, odd):
    assert jobs.payload_round_trip(spark, odd).count() == 0


def test_payload_batches_laws_on_the_invoice_item_feed(spark, sf001):
    feed_rows = jobs.gold_invoice_item(spark, sf001).count()
    batches = jobs.payload_batches(spark, sf001).collect()
    assert all(1 <= b["n_records"] <= 500 and b["feed"] == "invoiceItem" for b in batches)
    assert len({b["batch_id"] for b in batches}) == len(batches)
    assert sum(b["n_records"] for b in batches) == feed_rows
    assert all(len(json.loads(b["payload"])) == b["n_records"] for b in batches)


def land(spark, source, where, root):
    """A drop of the landed tables with only the documents that ``where`` keeps."""
    folder = tempfile.mkdtemp(prefix="drop-", dir=root)
    for name in ("vbak", "vbap", "vbpa", "vbrk", "vbrp", "ar_items"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        (df.where(where[name]) if name in where else df).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("load", [jobs.bronze_sales_order_load, jobs.bronze_billing_load, jobs.bronze_receivable_load])
def test_loads_after_two_drops_and_a_replay_equal_one_full_load(spark, odd, load):
    root = tempfile.mkdtemp(prefix="run-loads-")
    early = "coalesce(replace(trim({0}), '-', ''), '') < '20240701'"  # undated documents land at once
    first = land(spark, odd, {"vbak": early.format("erdat"), "vbrk": early.format("erdat"), "ar_items": early.format("budat")}, root)
    sizes = [load(spark, folder, tables=root).count() for folder in (first, odd, odd)]
    assert 0 < sizes[0] < sizes[1] == sizes[2]
    full, merged = load(spark, odd), load(spark, odd, tables=root)
    assert full.exceptAll(merged).count() == 0 and merged.exceptAll(full).count() == 0


def test_a_later_date_changes_overdue_status_without_duplicates(spark, odd):
    root = tempfile.mkdtemp(prefix="run-silver-")
    runs = [jobs.silver_receivable(spark, odd, RunSettings(as_of=day), root) for day in (date(2023, 1, 1), date(2025, 7, 1))]
    assert runs[0].count() == runs[1].count()
    assert runs[0].where("is_overdue").count() < runs[1].where("is_overdue").count()


# Per entity: landed rows of an object, and the column whose new value shows an edit.
CHANGED = {
    "customer": ("DEBI", "kunnr", {"kna1": {"erdat": "20250105"}}, "name1"),
    "material": ("MATERIAL", "matnr", {"mara": {}, "makt": {"spras": "S"}}, "maktx"),
    "equipment": ("EQUI", "equnr", {"equi": {}}, "sernr"),
    "sales_order": ("VERKBELEG", "vbeln", {"vbak": {"erdat": "20250105"}, "vbap": {"posnr": "000010"}}, "arktx"),
    "billing": ("FAKTBELEG", "vbeln", {"vbrk": {"erdat": "20250105"}, "vbrp": {"posnr": "000010"}}, "arktx"),
}


def test_contract_check_is_clean(spark, odd):
    rows = jobs.gold_contract_check(spark, odd).collect()
    assert len(rows) == 24
    assert all(r["nulls"] == 0 and r["bad_dates"] == 0 and r["bad_amounts"] == 0 and r["is_text"] for r in rows)


def test_scalar_seller_lookup_fails_on_ambiguous_invoices(spark, sf001):
    """An ambiguous invoice gets no seller, and every invoice keeps its row."""
    found = jobs.seller_scalar_lookup(spark, sf001)
    several = found.where("n_matches > 1")
    assert several.count() > 0 and several.where("seller is not null").count() == 0
    assert found.count() == Landing(spark, sf001).vbrk.count()


def test_replay_check_finds_nothing(spark, odd):
    assert jobs.incremental_replay_check(spark, odd).count() == 0


def test_customer_lookup_without_addresses_equals_full_entity(spark, odd):
    from dealerlake.plans.gold import customer_dim

    full = customer_dim(jobs.customers(spark, odd))
    lean = customer_dim(jobs.customer_lookup(spark, odd))
    assert full.exceptAll(lean).count() == 0 and lean.exceptAll(full).count() == 0
    assert full.count() == lean.count()
