"""Tables with one current version: replacing, changing by key, readers and writers at the same time."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbside.plans import dimensions, linkage
from curbside.sources.current import LOG, CurrentTable, current_path
from helpers import data_dir

ROW = "id string, value int, at int"


def rows(spark, *values):
    return spark.createDataFrame(values, ROW)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replacing_leaves_one_version_and_a_reader_its_own(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/t")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, ("a", 1, 0), ("b", 1, 0)))
    reader = table.read()
    unfinished = table._write(rows(spark, ("c", 9, 9)))  # a writer that dies before it files its entry
    assert found(table.read()) == [("a", 1, 0), ("b", 1, 0)]
    table.replace(rows(spark, ("a", 2, 0)), files=2)
    assert found(table.read()) == [("a", 2, 0)]
    assert found(reader) == [("a", 1, 0), ("b", 1, 0)]
    assert unfinished["folder"] not in str(table._parts())


def test_an_entry_cut_off_while_written_is_skipped(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/t")
    table.replace(rows(spark, ("a", 1, 0)))
    with open(f"{scratch}/t/{LOG}/000000000002", "w") as file:
        file.write('{"rows": {')  # deliberately cut off, made up for the test
    assert found(table.read()) == [("a", 1, 0)]
    table.replace(rows(spark, ("a", 2, 0)))
    assert found(table.read()) == [("a", 2, 0)]


def test_changes_by_key(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/t", key=("id",), compact_after=3)
    table.change(rows(spark, ("a", 1, 0), ("b", 1, 0), (None, 1, 0)))
    table.change(rows(spark, ("a", 2, 0)), removed=rows(spark, ("b", 0, 0)))
    assert found(table.read()) == sorted([("a", 2, 0), (None, 1, 0)], key=repr)
    table.compact()
    table.change(rows(spark, (None, 3, 0), ("c", 3, 0)))
    assert found(table.read()) == sorted([("a", 2, 0), (None, 3, 0), ("c", 3, 0)], key=repr)
    for value in range(4, 9):
        table.change(rows(spark, ("c", value, 0)))
        assert len(table._parts()[1]) <= 3
    assert found(table.read()) == sorted([("a", 2, 0), (None, 3, 0), ("c", 8, 0)], key=repr)


def test_older_rows_change_nothing_where_an_order_is_given(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/t", key=("id",), order=("at",))
    table.change(rows(spark, ("a", 1, 5)))
    table.change(rows(spark, ("a", 2, 3), ("b", 2, 3)))
    assert found(table.read()) == [("a", 1, 5), ("b", 2, 3)]
    table.compact()
    table.change(rows(spark, ("a", 3, 4), ("b", 3, 4)))
    assert found(table.read()) == [("a", 1, 5), ("b", 3, 4)]


def test_the_smallest_order_can_win(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/t", key=("id", "value"), order=("at",), earliest=True, compact_after=None)
    for at in (5, 3, 4):
        table.change(rows(spark, ("a", 1, at), (None, 1, at)))
    assert found(table.read()) == sorted([("a", 1, 3), (None, 1, 3)], key=repr)


def test_writers_at_the_same_time_lose_no_change(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/t", key=("id",), compact_after=4)
    table.replace(rows(spark, ("start", 0, 0)))
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: table.change(rows(spark, (f"w{i}", i, 0))), range(12)))
    assert found(table.read()) == sorted([("start", 0, 0)] + [(f"w{i}", i, 0) for i in range(12)], key=repr)


def test_jobs_run_twice_leave_one_current_table(spark):
    root = data_dir("odd")
    for job, name in ((dimensions.load_violation_codes, "violation_codes"), (linkage.match_cascade, "gold")):
        first, second = job(spark, root).count(), job(spark, root).count()
        assert first == second == CurrentTable(spark, current_path(spark, root, name)).read().count()
