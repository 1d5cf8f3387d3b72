"""Silver jobs: the nightly increment equals a rebuild, including arrivals a late ping withdraws."""

import datetime as dt

from pyspark.sql import functions as F

from transitflow.plans import jobs
from transitflow.plans.workspace import fresh_dir
from transitflow.sources.tables import read_table

POSITIONS = (
    "id string, label string, route_id bigint, trip_id string, latitude double, longitude double, speed double, "
    "timestamp string, vehicle_type int, bike_accessible string, wheelchair_accessible string, "
    "_ingest_ts timestamp, _ingest_date date"
)


def _network(spark):
    stops = spark.createDataFrame([(1, "S1", 47.0, 28.8)], "stop_id bigint, stop_name string, stop_lat double, stop_lon double")
    trips = spark.createDataFrame([("1_0", 1, 0)], "trip_id string, route_id bigint, direction_id int")
    stop_times = spark.createDataFrame([("1_0", 1, 0)], "trip_id string, stop_id bigint, stop_sequence bigint")
    return stops, trips, stop_times


def _ping(ts_text, ingest_day):
    ingest = dt.datetime(2024, 1, ingest_day, 12, tzinfo=dt.timezone.utc)
    return ("v1", "TB 1", 1, "1_0", 47.0, 28.8, 0.0, ts_text, 11, "x", "y", ingest, dt.date(2024, 1, ingest_day))


def test_late_ping_moves_an_arrival_across_midnight(spark):
    # Made-up pings at one stop: 00:05 local on Jan 2 ingested on Jan 2, and a late
    # 23:55 local on Jan 1 ingested on Jan 3, each nightly run done twice.
    rows = [_ping("2024-01-01T22:05:00Z", 2), _ping("2024-01-01T21:55:00Z", 3), _ping("2024-01-01T21:55:00Z", 3)]
    positions = spark.createDataFrame(rows, POSITIONS)
    bronze = fresh_dir(spark, "bronze")
    positions.write.partitionBy("_ingest_date").parquet(bronze)
    stops, trips, stop_times = _network(spark)

    silver = fresh_dir(spark, "silver")
    for day in (3, 3, 4, 4):
        jobs.run_daily(spark, spark.read.parquet(bronze), stops, trips, stop_times, silver, dt.date(2024, 1, day))
    daily = jobs.read_arrivals(spark, silver).select("arrival_timestamp", "date_key").collect()

    rebuilt = jobs.rebuild_silver(spark, positions, stops, trips, stop_times, fresh_dir(spark, "silver"))
    full = rebuilt.select("arrival_timestamp", "date_key").collect()
    assert sorted(daily) == sorted(full)
    assert [r["date_key"] for r in daily] == [dt.date(2024, 1, 1)]
    assert jobs.read_speed_fact(spark, silver).count() == 2
    assert spark.read.parquet(f"{silver}/fact_stop_arrival").where(F.col("date_key") == dt.date(2024, 1, 2)).count() == 1


def test_nightly_runs_add_new_pings_to_few_small_ledger_files(spark):
    # Made-up pings of 40 vehicles, half of them ingested again a day later among new ones, some without a speed.
    rows = [
        (f"v{i}", *_ping("2024-01-02T08:00:00Z", day)[1:6], None if i % 4 else 1.0, *_ping("2024-01-02T08:00:00Z", day)[7:])
        for day, vehicles in ((2, range(40)), (3, range(20, 60)))
        for i in vehicles
    ]
    positions = spark.createDataFrame(rows, POSITIONS).repartition(8)
    silver = fresh_dir(spark, "silver")
    for day in (3, 4, 4):
        jobs.run_daily(spark, positions, *_network(spark), silver, dt.date(2024, 1, day))
    ledger = spark.read.parquet(f"{silver}/ping_ledger")
    assert ledger.count() == jobs.read_speed_fact(spark, silver).count() == 60
    files = ledger.inputFiles()
    assert len(files) == 2 and all(f.endswith((".zstd.parquet", ".zst.parquet")) for f in files)


def test_each_date_gets_few_files(spark):
    rows = spark.range(10_000, numPartitions=8).selectExpr("id", "date_add(DATE'2024-01-01', CAST(id % 3 AS INT)) AS date_key")
    path = fresh_dir(spark, "by-date")
    jobs.write_by_date(rows, path)
    written = spark.read.parquet(path).groupBy("date_key").agg(F.countDistinct("_metadata.file_path").alias("files"), F.count("*").alias("n"))
    assert {(r["files"], r["n"] // 10) for r in written.collect()} == {(1, 333)}


def test_speed_fact_is_written_from_the_ledger_without_a_shuffle(spark):
    # Made-up ledger of three dates; only reading and writing its rows is left to do.
    rows = [(f"v{i}", 1, "1_0", 47.0, 28.8, 0.0, f"2024-01-0{1 + i % 3}T08:00:00Z") for i in range(300)]
    pings = spark.createDataFrame(rows, "id string, route_id long, trip_id string, latitude double, longitude double, speed double, timestamp string")
    ledger, fact = fresh_dir(spark, "ledger"), fresh_dir(spark, "fact")
    jobs.write_by_date(pings.selectExpr("*", "date(timestamp) AS date_key"), ledger)
    stored = spark.read.parquet(ledger)  # finding its columns is a job of its own
    group = fresh_dir(spark, "jobs")
    spark.sparkContext.setJobGroup(group, "writing the fact")
    jobs._write_speed_fact(stored, fact)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) == 1
    written = spark.read.parquet(fact).groupBy("date_key").agg(F.countDistinct("_metadata.file_path").alias("files"), F.count("*").alias("n"))
    assert {(r["files"], r["n"]) for r in written.collect()} == {(1, 100)}
