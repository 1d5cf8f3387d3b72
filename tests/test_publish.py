"""Gold publishing and dimension refresh: round trips and replacement rules."""

import datetime as dt

from transitflow.operators import serving
from transitflow.plans import gold as reports
from transitflow.plans import jobs, silver
from transitflow.plans.silver import facts
from transitflow.plans.workspace import fresh_dir
from transitflow.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_publish_twice_gives_the_same_tables(spark, sf0001):
    silver = fresh_dir(spark, "silver")
    stops, trips, stop_times = (read_table(spark, sf0001, n) for n in ("stops", "trips", "stop_times"))
    jobs.rebuild_silver(spark, read_table(spark, sf0001, "vehicle_positions"), stops, trips, stop_times, silver)
    gold = fresh_dir(spark, "gold")
    first = {r["table_name"]: r["rows"] for r in jobs.publish_gold_parquet(spark, silver, gold).collect()}
    second = {r["table_name"]: r["rows"] for r in jobs.publish_gold_parquet(spark, silver, gold).collect()}
    assert first == second and set(first) == {"agg_speed_hourly", "agg_arrivals_daily", "inferred_schedule"}
    served = serving.route_timetable(jobs.read_gold(spark, gold, "inferred_schedule"), reports.DEFAULT_ROUTE)
    assert served.count() > 0 and _same(served, reports.route_timetable(spark, sf0001))


def test_facts_are_stored_once_for_reports_that_use_them_twice(spark, sf0001):
    runs = reports.trip_runs(spark, sf0001)
    assert runs.inputFiles() and not any("vehicle_positions" in f for f in runs.inputFiles())
