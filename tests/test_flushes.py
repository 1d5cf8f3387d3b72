"""Merging bronze flushes loses and repeats nothing, wherever a run stops.  All rows are made up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import DateType, StringType, StructType, TimestampType

from transitflow.plans.workspace import fresh_dir
from transitflow.sources import flushes

SCHEMA = StructType().add("id", StringType()).add("file", StringType()).add("_ingest_ts", TimestampType()).add("_ingest_date", DateType())
DAY = dt.date(2026, 2, 2)


def flush(spark, number, day=DAY, rows=3):
    at = dt.datetime(2026, 2, 2, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=10 * number)
    return spark.createDataFrame([(f"v{i // 2}", None, at, day) for i in range(rows)], SCHEMA)


def contents(spark, table):
    return Counter(map(tuple, flushes.read_flushes(spark, table, SCHEMA).collect()))


def files(spark, table):
    return Counter(r["_ingest_date"] for r in flushes.current_files(spark, table).collect())


@pytest.fixture
def table(spark):
    path = fresh_dir(spark, "flushes-test")
    every = flush(spark, 0).union(flush(spark, 1)).union(flush(spark, 2, None)).union(flush(spark, 3, None)).union(flush(spark, 4, dt.date(2026, 2, 3)))
    flushes.append_flushes(every, path)
    return path


def test_each_date_becomes_one_file_and_stays(spark, table):
    want = contents(spark, table)
    assert sum(want.values()) == 15 and files(spark, table) == {DAY: 2, None: 2, dt.date(2026, 2, 3): 1}
    assert flushes.merge_flushes(spark, table, SCHEMA) == 4
    assert contents(spark, table) == want and set(files(spark, table).values()) == {1}
    assert flushes.replaced_files(spark, table).count() == 4
    names = {r["file"] for r in flushes.current_files(spark, table).collect()}
    assert flushes.merge_flushes(spark, table, SCHEMA) == 0
    assert {r["file"] for r in flushes.current_files(spark, table).collect()} == names


@pytest.mark.parametrize("writes", [0, 1])
def test_a_stopped_merge_changes_nothing(spark, table, monkeypatch, writes):
    """The merge stops before its data or, with them written, before its log."""
    want, write, done = contents(spark, table), DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        merging = "batch=merge-" in path or done
        if merging and len(done) == writes:
            raise KeyboardInterrupt
        write(self, path, *args, **kwargs)
        if merging:
            done.append(path)

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(DataFrameWriter, "parquet", stopping)
        flushes.merge_flushes(spark, table, SCHEMA)
    assert len(done) == writes and contents(spark, table) == want
    late = flush(spark, 9)
    flushes.append_flushes(late, table)
    want += Counter(map(tuple, late.collect()))
    assert flushes.merge_flushes(spark, table, SCHEMA) == 5
    assert contents(spark, table) == want and set(files(spark, table).values()) == {1}


def test_late_flushes_join_the_small_files_only(spark, table):
    flushes.merge_flushes(spark, table, SCHEMA)
    size = max(r["bytes"] for r in flushes.current_files(spark, table).collect())
    flushes.append_flushes(flush(spark, 9).union(flush(spark, 10)), table)
    want = contents(spark, table)
    # With a target below their size, all files count as full.
    assert flushes.merge_flushes(spark, table, SCHEMA, target_bytes=size // 2) == 0
    # One file for each started target: the three files of the day take two.
    assert flushes.merge_flushes(spark, table, SCHEMA, target_bytes=size + 1) == 3
    assert contents(spark, table) == want and files(spark, table)[DAY] == 2
    assert flushes.merge_flushes(spark, table, SCHEMA, target_bytes=size + 1) == 0


def test_an_empty_feed(spark):
    path = fresh_dir(spark, "flushes-test")
    flushes.append_flushes(flush(spark, 0).where("false"), path)
    assert flushes.merge_flushes(spark, path, SCHEMA) == 0 and not contents(spark, path)


def test_a_merge_shuffles_rows_once(spark):
    rows = spark.range(100).selectExpr("id", "current_date() AS _ingest_date", "concat('f', id % 4) AS _file")
    plan = spark.createDataFrame([(f"f{i}", i % 2) for i in range(4)], "file string, part long").checkpoint()
    dealt = flushes._dealt(rows, plan, 2)
    assert dealt.count() == 100
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
