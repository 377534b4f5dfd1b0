"""Tables stored by month, on made-up rows."""

import os
import tempfile

import pytest

from dealerlake.sources import tables as T

SCHEMA = "id string, day string, value int, _loaded_at string, _version int"


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-tables-")


def rows_of(df):
    return sorted(tuple(r)[:3] for r in df.select("id", "day", "value").collect())


def load(spark, root, rows, **options):
    """Rows of (id, day, value[, version]); each load has a load time of its own, which never counts as a change."""
    load.n = getattr(load, "n", 0) + 1
    df = spark.createDataFrame([(*r[:3], str(load.n), r[3] if len(r) > 3 else 1) for r in rows], SCHEMA)
    return rows_of(T.merge(df, root, "sales", ["id"], "day", **options))


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{root}/sales") for f in names if "/data-" in d and f.endswith(".parquet")}


def log(spark, root):
    return {(str(r.month)[:7], r.rows_before, r.rows_after, r.rows_changed, r.rewritten) for r in T.month_log(spark, root, "sales").collect()}


def test_a_merge_writes_only_months_with_changed_rows(spark, root):
    first = [("a", "20240105", 1), ("b", "20240210", 2), ("c", "2024-02-11", 3), ("d", "00000000", 4), (None, "20240301", 5)]
    assert load(spark, root, first[:-1]) == sorted(first[:-1])
    before = files(root)
    assert load(spark, root, [("b", "20240210", 20), ("a", "20240105", 1)]) == [("a", "20240105", 1), ("b", "20240210", 20), ("c", "2024-02-11", 3), ("d", "00000000", 4)]
    new = files(root) - before
    assert new and all("_month=2024-02" in f for f in new)
    assert log(spark, root) == {("2024-01", 1, 1, 0, False), ("2024-02", 2, 2, 1, True), ("None", 1, 1, 0, False)}
    assert T.newest_version(spark, root, "sales").cursor.isoformat() == "2024-02-11"


def test_a_replay_writes_nothing(spark, root):
    rows = [("a", "20240105", 1), ("b", "20240210", 2)]
    load(spark, root, rows)
    before = files(root)
    assert load(spark, root, rows) == rows
    assert files(root) == before and not any(r[-1] for r in log(spark, root))


def test_a_moved_row_changes_both_months(spark, root):
    load(spark, root, [("a", "20240105", 1), ("b", "20240210", 2)])
    assert load(spark, root, [("a", "20240210", 1)]) == [("a", "20240210", 1), ("b", "20240210", 2)]
    assert log(spark, root) == {("2024-01", 1, 0, 1, True), ("2024-02", 1, 2, 1, True)}


def test_an_older_version_never_replaces_a_newer_one(spark, root):
    load(spark, root, [("a", "20240105", 1, 5)])
    assert load(spark, root, [("a", "20240105", 9, 4)]) == [("a", "20240105", 1)]
    before = files(root)
    assert load(spark, root, [("a", "20240105", 1, 7)]) == load(spark, root, [("a", "20240105", 9, 6)]) == [("a", "20240105", 1)]
    assert files(root) == before  # a newer version without changes is remembered beside the months
    assert load(spark, root, [("a", "20240105", 9, 4)], replace=True) == [("a", "20240105", 9)]


def test_rows_leave_by_key_or_with_a_whole_load(spark, root):
    load(spark, root, [("a", "20240105", 1), ("b", "20240210", 2), ("c", "20240310", 3)])
    gone = spark.createDataFrame([("a",), ("never there",)], "id string")
    assert load(spark, root, [("b", "20240210", 2)], gone=gone) == [("b", "20240210", 2), ("c", "20240310", 3)]
    assert load(spark, root, [("c", "20240310", 3)], whole=True) == [("c", "20240310", 3)]
    assert load(spark, root, [], whole=True) == []
    assert load(spark, root, [("e", "20240105", 1)]) == [("e", "20240105", 1)]


def test_changes_since_a_version_hold_the_last_change_of_each_key(spark, root):
    load(spark, root, [("a", "20240105", 1), ("b", "20240210", 2), ("c", "20240310", 3)])
    assert T.changes_since(spark, root, "sales", None) is None and T.changes_since(spark, root, "sales", 1) is None
    load(spark, root, [("a", "20240105", 7), ("b", "20240210", 8)])
    load(spark, root, [("a", "20240105", 9)], gone=spark.createDataFrame([("b",)], "id string"))
    found = T.changes_since(spark, root, "sales", 1).selectExpr("_key.id", "value", "_gone").collect()
    assert sorted(map(tuple, found)) == [("a", 9, False), ("b", None, True)]


def test_a_failed_write_leaves_the_table_as_it_was(spark, root):
    load(spark, root, [("a", "20240105", 1)])
    broken = spark.createDataFrame([("a", "20240105", 2, "x", 1)], SCHEMA).selectExpr("id", "day", "cast(raise_error('made up') as int) as value", "_loaded_at", "_version")
    with pytest.raises(Exception, match="made up"):
        T.merge(broken, root, "sales", ["id"], "day")
    assert rows_of(T.read_table(spark, root, "sales")) == [("a", "20240105", 1)]


def test_a_whole_merge_makes_its_rows_once(spark, root):
    rows = [("a", "20240105", 1), ("b", "20240210", 2), ("c", "20240311", 3)]
    load(spark, root, rows)
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    updates = spark.createDataFrame([("a", "20240105", 10, "", 1), ("b", "20240210", 2, "", 1)], SCHEMA).mapInArrow(counted, SCHEMA)
    assert rows_of(T.merge(updates, root, "sales", ["id"], "day", whole=True)) == [("a", "20240105", 10), ("b", "20240210", 2)]
    assert made.value == 2
    assert log(spark, root) == {("2024-01", 1, 1, 1, True), ("2024-02", 1, 1, 0, False), ("2024-03", 1, 0, 1, True)}


def test_merge_of_dealt_rows_finds_null_keys_and_missing_rows(spark, root):
    schema = "doc string, item string, day string, v string, _version struct<at: int>"
    load = lambda rows, whole: T.merge(spark.createDataFrame(rows, schema), root, "t", ["doc", "item"], "day", whole=whole, deal_by=["doc"])
    load([("a", None, "20250101", "old", (1,)), ("b", "1", "20250101", "kept", (1,)), ("c", "1", "20250201", "kept", (2,))], True)
    newer = [("a", None, "20250301", "new", (2,)), ("c", "1", "20250201", "stale", (1,))]
    assert {(r.doc, r.v) for r in load(newer, False).collect()} == {("a", "new"), ("b", "kept"), ("c", "kept")}
    assert {(r.doc, r.v) for r in load(newer, True).collect()} == {("a", "new"), ("c", "stale")}
