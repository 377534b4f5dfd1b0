"""Operators on small built tables: dedup rules, lookups, batching, export and delivery."""

import json
import os
import tempfile
import uuid
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import flag_set, parse_date
from dealerlake.operators import delivery, profiling
from dealerlake.operators.relational import keyed_upsert, latest_per_key, lookup
from dealerlake.plans import bronze as B
from dealerlake.plans import discovery as D
from dealerlake.plans import silver as S
from dealerlake.plans import views as VW
from dealerlake.sources.landing import LANDED_COLUMNS

LOADED = datetime(2025, 7, 1, 6, 0, 0)


def table(spark, name, rows):
    cols = LANDED_COLUMNS[name]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def test_latest_per_key_null_lowest_and_hot_copies(spark):
    rows = [("k", "20240101", "a"), ("k", None, "b"), ("k", "20240301", "c"), ("j", None, "d")]
    rows += [("hot", "20240101", "same")] * 5000
    df = spark.createDataFrame(rows, "key string, d string, v string")
    got = {r["key"]: r["v"] for r in latest_per_key(df, ["key"], [parse_date("d")]).collect()}
    assert got == {"k": "c", "j": "d", "hot": "same"}


def test_billing_extract_late_cancellation_wins_and_seller_lowest(spark):
    vbrk = table(spark, "vbrk", [
        {"vbeln": "9001", "erdat": "20240101", "aedat": "20240101", "fksto": "", "netwr": "10.00"},
        {"vbeln": "9001", "erdat": "20240101", "aedat": "20240105", "fksto": "X", "netwr": "10.00"},
        {"vbeln": "9002", "erdat": "20240101", "aedat": "20240101", "fksto": None},
    ])
    vbrp = table(spark, "vbrp", [{"vbeln": "9001", "posnr": "000010", "netwr": "5.00-"}] * 3
                 + [{"vbeln": "9002", "posnr": "000010"}, {"vbeln": "9003", "posnr": "000010"}])
    vbpa = table(spark, "vbpa", [
        {"vbeln": "9001", "posnr": "000000", "parvw": "VE", "parnr": "00000200"},
        {"vbeln": "9001", "posnr": "000000", "parvw": "VE", "parnr": "00000100"},
        {"vbeln": "9001", "posnr": "000010", "parvw": "VE", "parnr": "00000050"},
    ])
    rows = {r["vbeln"]: r for r in B.bronze_billing(vbrk, vbrp, vbpa, LOADED).collect()}
    assert set(rows) == {"9001", "9002"}
    assert rows["9001"]["fksto"] == "X" and rows["9001"]["parnr"] == "00000100" and rows["9001"]["netwr_i"] == "5.00-"
    assert rows["9002"]["parnr"] == ""


def test_cursor_is_inclusive_and_keeps_undated(spark):
    vbrk = table(spark, "vbrk", [{"vbeln": "1", "erdat": "20250101"}, {"vbeln": "2", "erdat": "20241231"},
                                 {"vbeln": "3", "erdat": "junk"}, {"vbeln": "4", "erdat": None}])
    vbrp = table(spark, "vbrp", [{"vbeln": v, "posnr": "000010"} for v in "1234"])
    vbpa = table(spark, "vbpa", [{"vbeln": "0", "posnr": "000000", "parvw": "VE", "parnr": "1"}])
    got = sorted(r["vbeln"] for r in B.bronze_billing(vbrk, vbrp, vbpa, LOADED, date(2025, 1, 1)).collect())
    assert got == ["1", "3", "4"]


def test_keyed_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(tuple(r) for r in keyed_upsert(target, updates, ["k"]).collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_lookup_blank_keys_never_match_each_other(spark):
    fact = spark.createDataFrame([("1", ""), ("2", " "), ("3", None), ("4", "B1")], "id string, batch string")
    dim = spark.createDataFrame([("", "blank unit"), ("B1", "unit")], "batch string, unit string")
    from dealerlake.functions.cleaning import non_blank

    got = {r["id"]: r["unit"] for r in lookup(fact, dim, ["batch"], ["batch"], matchable=non_blank("batch"),
                                              spread=F.col("id")).collect()}
    assert got == {"1": None, "2": None, "3": None, "4": "unit"}


def check_batches(feed, batches, size):
    out = batches.collect()
    assert all(1 <= r["n_records"] <= size for r in out)
    assert len({r["batch_id"] for r in out}) == len(out)
    records = Counter()
    for r in out:
        items = json.loads(r["payload"])
        assert len(items) == r["n_records"]
        records.update(json.dumps(i, sort_keys=True, ensure_ascii=False) for i in items)
    expected = Counter(json.dumps(r.asDict(), sort_keys=True, ensure_ascii=False) for r in feed.collect())
    assert records == expected
    return out


class ScriptedTransport:
    """Answers from a fixed script per payload, for testing the response policy."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}
        self.logins = 0

    def login(self):
        self.logins += 1

    def __call__(self, feed, payload):
        return self.script[payload].pop(0)


@pytest.mark.parametrize("codes,outcomes,alert", [
    ([200], ["sent"], False),
    ([400], ["rejected"], True),
    ([401, 200], ["retry", "sent"], False),
    ([429, 429, 200], ["retry", "retry", "sent"], False),
    ([500, 500, 500, 500], ["retry", "retry", "retry", "failed"], True),
    ([503, 200], ["retry", "sent"], False),
])
def test_send_policy(codes, outcomes, alert):
    waits = []
    rows = delivery.send_one("item", "b1", "p", ScriptedTransport({"p": codes}), delivery.DeliveryPolicy(),
                             waits.append, lambda: 0.0)
    assert [r[4] for r in rows] == outcomes
    assert rows[-1][5] is alert
    if codes[:2] == [429, 429]:
        assert waits == [1.0, 2.0]


def test_no_minute_has_more_requests_than_allowed():
    """A made-up clock that only moves when a lane waits; one batch is split down to its bad record, others need a retry."""
    now, sent = [0.0], []

    def transport(feed, payload):
        sent.append(now[0])
        return 400 if '"bad"' in payload else 401 if len(sent) % 7 == 0 else 200

    sleep = lambda seconds: now.__setitem__(0, now[0] + seconds)
    policy = delivery.DeliveryPolicy(requests_per_minute=100, lanes=1)
    pacer = delivery.Pacer(60 / 100, sleep, lambda: now[0])
    for i in range(60):
        payload = json.dumps([{"a": "bad" if i % 20 == 0 and j == 3 else str(j)} for j in range(50)])
        delivery.send_one("item", f"b{i}", payload, transport, policy, sleep, lambda: now[0], pacer)
    assert len(sent) > 90
    assert all(b - a >= 0.6 - 1e-9 for a, b in zip(sent, sent[1:]))


def test_settled_parts_of_a_split_batch_are_not_sent_again():
    payload = json.dumps([{"a": "1"}, {"a": "2"}, {"a": "bad"}, {"a": "4"}])
    down, sent = [True], []

    def transport(feed, payload):
        sent.append(payload)
        return 400 if '"bad"' in payload else 503 if down[0] and '"4"' in payload else 200

    run = lambda done: delivery.send_one("item", "b", payload, transport, delivery.DeliveryPolicy(), lambda s: None, lambda: 0.0, None, frozenset(done))
    first = run(())
    assert first[-1][4] == "failed"
    sent.clear()
    down[0] = False
    assert run(r[1] for r in first if r[4] in delivery.DONE)[-1][4] == "split"
    assert [json.loads(p) for p in sent if "bad" not in p] == [[{"a": "4"}]]


def test_backoff_is_capped():
    p = delivery.DeliveryPolicy()
    assert [delivery.backoff_seconds(i, p) for i in range(8)] == [1, 2, 4, 8, 16, 32, 60, 60]


class CountingTransport:
    """Stands in for the partner's interface: files every request, and rejects payloads with the made-up record "bad"."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, feed, payload):
        if '"bad"' in payload:
            return 400
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write(payload)
        return 200

    def delivered(self):
        return [r["a"] for name in os.listdir(self.folder) for r in json.load(open(os.path.join(self.folder, name)))]


FAST = delivery.DeliveryPolicy(10**9)


def test_receivable_aging_subtracts_credits(spark):
    items = table(spark, "ar_items", [
        {"bukrs": "C", "kunnr": "1", "belnr": b, "gjahr": "2025", "buzei": "1", "zfbdt": "20250620", "dmbtr": "9", "wrbtr": w, "waers": "USD", "shkzg": s}
        for b, w, s in (("1", "100", "S"), ("2", "30", "H"))
    ])
    as_of, extra = date(2025, 7, 1), ("shkzg", "wrbtr")
    bronze = B.audit(B.receivable_extract(items, extra=extra), "receivables", datetime(2025, 7, 1))
    got = D.receivable_aging(S.silver_receivable(bronze, as_of, extra), as_of).collect()
    assert [(r.currency, r.bucket, r.n_items, float(r.open_amount)) for r in got] == [("USD", "1-30", 2, 70.0)]


def test_profiles_take_values_as_landed(spark):
    rows = spark.createDataFrame([("x", "9999-12-31"), (" x", "20240230")], "a string, erdat string")
    assert profiling.row_counts("t", rows).first().rows_distinct == 2
    assert {r.column_name: r.bad_dates for r in profiling.raw_value_profile("t", rows).collect()} == {"a": 0, "erdat": 1}


def test_change_log_view_holds_each_change_once(spark):
    change = {"objectclas": "DEBI", "objectid": "1", "changenr": "7", "fname": "NAME1"}
    assert VW.extract_change_log(table(spark, "change_log", [change, change])).count() == 1


def test_seller_scalar_lookup_fails_on_two_matches(spark):
    """Two partners leave the seller open, even with equal accounts; a partner pulled twice is one."""
    vbrk = table(spark, "vbrk", [{"vbeln": "1", "kunag": "c"}, {"vbeln": "2", "kunag": "d"}, {"vbeln": "2", "kunag": "d"}])
    one = table(spark, "vbpa", [{"vbeln": "1", "posnr": "000000", "parvw": "VE", "kunnr": " 5", "parnr": "9"}])
    found = lambda vbpa: sorted(map(tuple, D.seller_scalar_lookup(vbrk, vbpa).collect()))
    assert found(one) == found(one.unionByName(one)) == [("1", "c", " 5", 1), ("2", "d", None, 0), ("2", "d", None, 0)]
    other = table(spark, "vbpa", [{"vbeln": "1", "posnr": "000000", "parvw": "VE", "kunnr": " 5", "parnr": "8"}])
    assert found(one.unionByName(other)) == [("1", "c", None, 2), ("2", "d", None, 0), ("2", "d", None, 0)]


def test_header_fields_from_lowest_numeric_item(spark):
    from dealerlake.plans.gold import first_item

    df = spark.createDataFrame([("1", "100", "late"), ("1", "20", "early"), ("1", "", "blank")],
                               "doc string, item string, v string")
    assert first_item(df, "doc", "item", ["v"]).first()["v"] == "early"


def test_flag_set_on_cancel_wins_tie(spark):
    df = spark.createDataFrame([("k", "20240101", ""), ("k", "20240101", "X")], "key string, aedat string, fksto string")
    assert latest_per_key(df, ["key"], [parse_date("aedat"), flag_set("fksto")]).first()["fksto"] == "X"


def test_table_helpers(spark):
    from dealerlake.operators import cleaning as CL
    from dealerlake.operators.relational import config_lookup

    df = spark.createDataFrame([("1", " a ", "X"), ("2", None, None), (None, None, None)], "k string, v string, f string")
    assert CL.drop_empty_rows(df).count() == 2
    assert CL.project_rename(df, {"v": "value", "k": "key"}).columns == ["value", "key"]
    assert [r["k"] for r in CL.soft_delete_filter(df, "f", drop=True).collect()] == ["2", None]
    assert [r["k"] for r in CL.key_list_filter(df, "k", ["2"]).collect()] == ["2"]
    assert [r["k"] for r in CL.key_list_filter(df, "k", spark.createDataFrame([("1",)], "x string")).collect()] == ["1"]
    assert CL.stringify_columns(spark.createDataFrame([(5,)], "n int")).schema.simpleString() == "struct<n:string>"
    assert [r["k"] for r in CL.ordered_extract(df.where("k is not null"), "k", descending=("k",)).collect()] == ["2", "1"]
    assert CL.union_all(df, df).count() == 6
    config = spark.createDataFrame([("1", "CL01")], "k string, company string")
    got = {r["k"]: r["company"] for r in config_lookup(df, config, "k", "company", default="?").collect()}
    assert got == {"1": "CL01", "2": "?", None: "?"}


@pytest.mark.parametrize("name,width,keys", [
    ("extract_customer", 23, None), ("extract_seller", 1, ["SellerPartner"]),
    ("extract_sales_order", 26, ["SalesOrder", "SalesOrderItem"]), ("extract_material", 21, ["Material", "Plant"]),
    ("extract_billing", 35, ["BillingDocument", "BillingItem"]), ("extract_equipment", 11, ["EquipmentNumber"]),
    ("extract_receivables", 22, ["CompanyCode", "Customer", "AccountingDoc", "FiscalYear", "LineItem"]),
    ("extract_change_log", 13, None),
])
def test_extraction_views_width_and_key(spark, odd, name, width, keys):
    from dealerlake import jobs

    df = getattr(jobs, name)(spark, odd)
    assert len(df.columns) == width
    if keys:
        assert df.groupBy(*keys).count().where("count > 1").count() == 0


def test_versioned_merge_never_lets_a_stale_window_win(spark):
    # An undated header version is read by every cursor window.
    vbrk = table(spark, "vbrk", [{"vbeln": "1", "erdat": None, "aedat": "20230101", "fksto": "", "fkart": "OLD"},
                                 {"vbeln": "1", "erdat": "20240101", "aedat": "20240201", "fksto": "", "fkart": "NEW"}])
    vbrp = table(spark, "vbrp", [{"vbeln": "1", "posnr": "000010"}])
    vbpa = table(spark, "vbpa", [{"vbeln": "1", "posnr": "000000", "parvw": "VE", "parnr": "5"}])
    first = B.bronze_billing(vbrk, vbrp, vbpa, LOADED, None, with_version=True)
    later = B.bronze_billing(vbrk, vbrp, vbpa, LOADED, date(2024, 7, 1), with_version=True)
    assert later.first()["fkart"] == "OLD"
    merged = B.merge_into(B.merge_into(first, later, B.BILLING_KEYS), later, B.BILLING_KEYS)
    assert [r["fkart"] for r in merged.collect()] == ["NEW"]
    plain = keyed_upsert(first.drop("_version"), later.drop("_version"), B.BILLING_KEYS)
    assert [r["fkart"] for r in plain.collect()] == ["OLD"]


def test_limit_rows_and_reportable_filter(spark):
    from dealerlake.operators.cleaning import limit_rows
    from dealerlake.plans.gold import reportable_filter

    df = spark.createDataFrame([(i, "JD" if i % 2 else "OTHER", i % 3 == 0) for i in range(10)],
                               "n int, brand string, is_cancelled boolean")
    assert [r["n"] for r in limit_rows(df, 3, "n").collect()] == [0, 1, 2]
    assert limit_rows(df, 4).count() == 4
    assert sorted(r["n"] for r in reportable_filter(df, "JD", drop_cancelled=True).collect()) == [1, 5, 7]


def test_apply_changes_last_operation_wins(spark):
    from dealerlake.operators.relational import apply_changes

    snapshot = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "k string, v string")
    changes = spark.createDataFrame([
        ("1", "a1", "U", 1), ("1", "a2", "U", 2),
        ("2", None, "D", 1),
        ("3", None, "D", 1), ("3", "c2", "I", 2),
        ("4", "d", "I", 1), ("4", None, "D", 2),
        ("5", "e", "I", 1),
    ], "k string, v string, op string, seq int")
    got = sorted(tuple(r) for r in apply_changes(snapshot, changes, ["k"], ["seq"]).collect())
    assert got == [("1", "a2"), ("3", "c2"), ("5", "e")]
