"""Streaming loads: late headers and partners, restarts and replays change nothing."""

import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest

from dealerlake.plans import bronze as B
from dealerlake.sources.landing import LANDED_COLUMNS, landed_schema
from dealerlake.streaming import fold_stream as FS

LOADED = datetime(2025, 7, 1, 6, 0, 0)


def rows_of(spark, name, rows):
    cols = LANDED_COLUMNS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], landed_schema(name))


def land(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_billing_stream_equals_batch_load_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    landing = {t: f"{root}/landing/{t}" for t in ("vbrk", "vbrp", "vbpa")}
    location, checkpoint = f"{root}/bronze", f"{root}/checkpoint"
    drop1 = {
        "vbrp": [{"vbeln": "9001", "posnr": "000010", "netwr": "1.00"}, {"vbeln": "9002", "posnr": "000010"}],
        "vbrk": [{"vbeln": "9002", "erdat": "20240101", "aedat": "20240101", "fksto": ""}],
        "vbpa": [{"vbeln": "9000", "posnr": "000000", "parvw": "VE", "parnr": "1"}],
    }
    # The header of 9001 and a later cancellation of 9002 arrive in a second drop, with the seller.
    drop2 = {
        "vbrk": [{"vbeln": "9001", "erdat": "20240102", "aedat": "20240102"},
                 {"vbeln": "9002", "erdat": "20240101", "aedat": "20240301", "fksto": "X"}],
        "vbpa": [{"vbeln": "9001", "posnr": "000000", "parvw": "VE", "parnr": "00000007"}],
        "vbrp": [{"vbeln": "9001", "posnr": "000010", "netwr": "1.00"}],
    }
    for t, rows in drop1.items():
        land(rows_of(spark, t, rows), landing[t], 1)
    FS.start_fold_stream(spark, FS.BILLING, {t: landing[t] for t in landing}, location, checkpoint, LOADED).awaitTermination()
    first = bag(FS.current_bronze(spark, location, FS.BILLING), ["vbeln", "fksto", "parnr"])
    assert first == Counter({("9002", "", ""): 1})
    for t, rows in drop2.items():
        land(rows_of(spark, t, rows), landing[t], 2)
    # Restart from the same checkpoint: only the new files are read.
    FS.start_fold_stream(spark, FS.BILLING, {t: landing[t] for t in landing}, location, checkpoint, LOADED).awaitTermination()
    FS.start_fold_stream(spark, FS.BILLING, {t: landing[t] for t in landing}, location, checkpoint, LOADED).awaitTermination()
    streamed = FS.current_bronze(spark, location, FS.BILLING)
    batch = B.bronze_billing(spark.read.schema(landed_schema("vbrk")).parquet(landing["vbrk"]).drop("part"),
                             spark.read.schema(landed_schema("vbrp")).parquet(landing["vbrp"]),
                             spark.read.schema(landed_schema("vbpa")).parquet(landing["vbpa"]), LOADED)
    cols = list(B.BILLING_COLUMNS)
    assert bag(streamed, cols) == bag(batch, cols)
    assert bag(streamed, ["vbeln", "fksto", "parnr"]) == Counter({("9001", None, "00000007"): 1, ("9002", "X", ""): 1})


def test_replayed_micro_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-replay-")
    landing = {t: f"{root}/landing/{t}" for t in ("vbrk", "vbrp", "vbpa")}
    location, checkpoint = f"{root}/bronze", f"{root}/checkpoint"
    land(rows_of(spark, "vbrk", [{"vbeln": "1", "erdat": "20240101", "aedat": "20240101", "fksto": ""}]), landing["vbrk"], 1)
    land(rows_of(spark, "vbrp", [{"vbeln": "1", "posnr": "000010"}, {"vbeln": "1", "posnr": "000020"}]), landing["vbrp"], 1)
    land(rows_of(spark, "vbpa", [{"vbeln": "1", "posnr": "000000", "parvw": "VE", "parnr": "7"}]), landing["vbpa"], 1)
    FS.start_fold_stream(spark, FS.BILLING, landing, location, checkpoint, LOADED).awaitTermination()
    before = bag(FS.current_bronze(spark, location, FS.BILLING), list(B.BILLING_COLUMNS) + ["_loaded_at"])
    # Simulate a crash after the batch was stored but before it was committed.
    os.remove(f"{checkpoint}/commits/0")
    if os.path.exists(f"{checkpoint}/commits/.0.crc"):
        os.remove(f"{checkpoint}/commits/.0.crc")
    FS.start_fold_stream(spark, FS.BILLING, landing, location, checkpoint, LOADED).awaitTermination()
    after = bag(FS.current_bronze(spark, location, FS.BILLING), list(B.BILLING_COLUMNS) + ["_loaded_at"])
    assert len(os.listdir(f"{location}/bronze/era=0/batch_id=0")) == 2
    assert after == before and sum(after.values()) == 2


def test_receivable_stream_late_clearing_replaces_open_item(spark):

    root = tempfile.mkdtemp(prefix="run-recv-")
    landing, location, checkpoint = {"ar_items": f"{root}/landing"}, f"{root}/bronze", f"{root}/checkpoint"
    key = {"bukrs": "CL01", "kunnr": "0001000001", "belnr": "1800000001", "gjahr": "2024", "buzei": "001",
           "vbeln": "9001"}
    other = dict(key, bukrs="CL02")
    land(rows_of(spark, "ar_items", [dict(key, budat="20240101", augbl="", augdt="00000000"), other]), landing["ar_items"], 1)
    FS.start_fold_stream(spark, FS.RECEIVABLES, landing, location, checkpoint, LOADED).awaitTermination()
    land(rows_of(spark, "ar_items", [dict(key, budat="20240101", augbl="1400000009", augdt="20240301"),
                                     dict(key, budat="20240101", augbl="", augdt=None)]), landing["ar_items"], 2)
    FS.start_fold_stream(spark, FS.RECEIVABLES, landing, location, checkpoint, LOADED).awaitTermination()
    got = {r["bukrs"]: (r["augbl"], r["augdt"]) for r in FS.current_bronze(spark, location, FS.RECEIVABLES).collect()}
    assert got == {"CL01": ("1400000009", "20240301"), "CL02": (None, None)}


@pytest.mark.parametrize("first", ["vbrk", "vbrp", "vbpa"])
def test_parts_may_arrive_one_by_one_and_state_is_compacted(spark, monkeypatch, first):
    """Each table lands alone, in turn; every second batch folds the state, and later ones read no older folder."""
    monkeypatch.setattr(FS, "COMPACT_EVERY", 2)
    root = tempfile.mkdtemp(prefix="run-compact-")
    landing = {t: f"{root}/landing/{t}" for t in ("vbrk", "vbrp", "vbpa")}
    rows = {
        "vbrk": {"vbeln": "1", "erdat": "20240101", "aedat": "20240101"},
        "vbrp": {"vbeln": "1", "posnr": "000010", "arktx": "old"},
        "vbpa": {"vbeln": "1", "posnr": "000000", "parvw": "VE", "parnr": "7"},
    }
    for table in landing.values():
        os.makedirs(table)
    reads, read = [], FS.stored_state

    def watched(*args):
        reads.append((args[-1], read(*args)))
        return reads[-1][1]

    monkeypatch.setattr(FS, "stored_state", watched)
    late = dict(rows["vbrk"], aedat="20240301", fksto="X")
    for n, (table, row) in enumerate([(first, rows[first]), *((t, r) for t, r in rows.items() if t != first), ("vbrk", late)]):
        land(rows_of(spark, table, [row]), landing[table], n)
        FS.start_fold_stream(spark, FS.BILLING, landing, f"{root}/bronze", f"{root}/checkpoint", LOADED).awaitTermination()
    got = bag(FS.current_bronze(spark, f"{root}/bronze", FS.BILLING), ["vbeln", "posnr", "fksto", "parnr"])
    assert got == Counter({("1", "000010", "X", "7"): 1})
    last = [f for batch, df in reads if batch == 3 for f in df.inputFiles()]
    assert last and all("batch_id=2/" in f or "batch_id=3/" in f for f in last)


def test_reads_stay_flat_and_survive_a_crash_while_versions_are_folded(spark, monkeypatch):
    """Every third batch begins an era; one of them fails between the folded rows and its own, and is run again."""
    monkeypatch.setattr(FS, "COMPACT_EVERY", 3)
    root = tempfile.mkdtemp(prefix="run-eras-")
    landing, location = {"ar_items": f"{root}/landing"}, f"{root}/bronze"
    key = {"bukrs": "CL01", "kunnr": "1", "gjahr": "2024", "buzei": "001", "budat": "20240101"}
    run = lambda: FS.start_fold_stream(spark, FS.RECEIVABLES, landing, location, f"{root}/checkpoint", LOADED).awaitTermination()
    table = lambda: FS.current_bronze(spark, location, FS.RECEIVABLES)
    read, files, wanted = FS.current_bronze, [], {}
    for n in range(10):
        # One new document in each batch, and the first one cleared again and again.
        rows = [dict(key, belnr=f"{n}", augbl=""), dict(key, belnr="0", augbl=f"9{n}", augdt=f"202402{n + 10}")]
        before = dict(wanted)
        wanted |= {f"{n}": "", "0": f"9{n}"}
        land(rows_of(spark, "ar_items", rows), landing["ar_items"], n)
        if n == 6:
            def stop_after_folding(*args):
                read(*args).write.parquet(f"{location}/bronze/era=2/batch_id=5/attempt=stopped")
                raise RuntimeError("executor lost")

            monkeypatch.setattr(FS, "current_bronze", stop_after_folding)
            with pytest.raises(Exception, match="executor lost"):
                run()
            monkeypatch.setattr(FS, "current_bronze", read)
            assert {r.belnr: r.augbl for r in table().collect()} == before
        run()
        assert Counter((r.belnr, r.augbl) for r in table().collect()) == Counter(wanted.items())
        files.append({f.split("/bronze/era=")[1].split("/attempt=")[0] for f in table().inputFiles()})
    assert max(map(len, files)) <= 4
    assert files[-1] == {"3/batch_id=8", "3/batch_id=9"}
