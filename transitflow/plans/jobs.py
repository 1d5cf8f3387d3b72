"""Batch jobs that write silver and gold: rebuild, the nightly increment, and the weekly publish.

Silver layout under ``silver_root``: ``dim_stops``, ``dim_trips``,
``dim_stop_times`` (whole snapshots), ``ping_ledger`` (distinct seven-field
pings as reported, by local date), ``fact_vehicle_speed`` and
``fact_stop_arrival`` (both partitioned by ``date_key``).  Arrivals are
computed from the *written* speed fact, so the dedup shuffle is never
repeated and a lost executor only recomputes from stored files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions import timefmt as tf
from transitflow.operators import arrivals as A
from transitflow.operators import network as N
from transitflow.operators import pings as P
from transitflow.operators import reports as R
from transitflow.sources import jdbc
from transitflow.sources.tables import TABLE_SCHEMAS

DIMENSIONS = ("stops", "trips", "stop_times")

# Declared schemas of the written facts, so that an empty one can be read too.
LEDGER_SCHEMA = (
    "id string, route_id bigint, trip_id string, latitude double, longitude double, speed double, timestamp string, date_key date"
)
SPEED_FACT_SCHEMA = (
    "vehicle_id string, route_id bigint, trip_id string, latitude double, longitude double, speed double, "
    "timestamp timestamp, hour int, date_key date"
)
ARRIVAL_FACT_SCHEMA = (
    "vehicle_id string, route_id bigint, trip_id string, stop_id bigint, stop_name string, stop_sequence bigint, "
    "arrival_timestamp timestamp, hour int, date_key date, distance_m double, prev_arrival timestamp"
)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there; any fault but a missing path is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_by_date(table: DataFrame, path: str, mode: str = "overwrite", replace: str = "static") -> None:
    """Write a table with a folder per ``date_key``.

    Rows are brought together by date first, so each date gets a few files of
    even size and not one from every task.  ``replace`` says what an
    overwrite replaces: everything (``static``) or the dates that the table
    has (``dynamic``).
    """
    writer = table.hint("rebalance", "date_key").write.mode(mode).option("partitionOverwriteMode", replace)
    writer.partitionBy("date_key").parquet(path)


def _dated_pings(positions: DataFrame) -> DataFrame:
    """Active-trip pings with their local date, repeats kept."""
    return P.active_pings(positions).withColumn("date_key", tf.local_date(tf.parse_instant("timestamp")))


def _write_ledger(dated: DataFrame, path: str, seen: DataFrame | None = None) -> None:
    """Replace the ledger by the distinct pings of ``dated``, or add those that ``seen``, rows of it, lack.

    One shuffle by ranges of dates and vehicles brings repeats together, gives
    tasks even shares and each date's folder few files.  In a file a vehicle's
    pings stand in order of time, which stores them in less space.
    """
    if seen is None:
        pings = dated.repartitionByRange("date_key", "id").distinct()
    else:
        rows = dated.withColumn("_seen", F.lit(False)).unionByName(seen.withColumn("_seen", F.lit(True)))
        found = rows.repartitionByRange("date_key", "id").groupBy(*dated.columns).agg(F.max("_seen").alias("_seen"))
        pings = found.where(~F.col("_seen")).drop("_seen")
    writer = pings.sortWithinPartitions("date_key", "id", "timestamp").write.mode("overwrite" if seen is None else "append")
    writer.option("compression", "zstd").partitionBy("date_key").parquet(path)


def _write_speed_fact(ledger: DataFrame, path: str, replace: str = "static") -> None:
    """Write the speed fact of ledger rows with a folder per ``date_key``.

    The ledger's files hold one date each, and few of them, so the fact gets
    as few without another shuffle.
    """
    fact = P.fact_vehicle_speed(ledger.select(*P.PING_COLUMNS))
    writer = fact.write.mode("overwrite").option("partitionOverwriteMode", replace).option("compression", "zstd")
    writer.partitionBy("date_key").parquet(path)


def write_dimensions(silver_root: str, stops: DataFrame, trips: DataFrame, stop_times: DataFrame) -> None:
    """Replace the dimension snapshots whole, rows as stored (no deduplication)."""
    for name, df in (("stops", stops), ("trips", trips), ("stop_times", stop_times)):
        df.write.mode("overwrite").parquet(_path(silver_root, f"dim_{name}"))


def read_dimension(spark: SparkSession, silver_root: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_path(silver_root, f"dim_{name}"))


def _arrivals_from_fact(spark: SparkSession, silver_root: str, fact: DataFrame) -> DataFrame:
    stops, stop_times = (read_dimension(spark, silver_root, name) for name in ("stops", "stop_times"))
    return A.fact_stop_arrival(A.geofence_hits(fact, N.trip_stop_visits(stop_times, stops)))


def rebuild_silver(spark: SparkSession, positions: DataFrame, stops: DataFrame, trips: DataFrame,
                   stop_times: DataFrame, silver_root: str) -> DataFrame:
    """Recompute dimensions and both facts from all of bronze, replacing silver.

    Returns the written arrival fact, read back.
    """
    write_dimensions(silver_root, stops, trips, stop_times)
    ledger_path, fact_path = _path(silver_root, "ping_ledger"), _path(silver_root, "fact_vehicle_speed")
    _write_ledger(_dated_pings(positions), ledger_path)
    _write_speed_fact(spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), fact_path)
    arrivals = _arrivals_from_fact(spark, silver_root, read_speed_fact(spark, silver_root))
    write_by_date(arrivals, _path(silver_root, "fact_stop_arrival"))
    return read_arrivals(spark, silver_root)


def read_arrivals(spark: SparkSession, silver_root: str) -> DataFrame:
    """The written arrival fact (placeholder rows of replaced dates left out)."""
    return (
        spark.read.schema(ARRIVAL_FACT_SCHEMA).parquet(_path(silver_root, "fact_stop_arrival"))
        .where(F.col("arrival_timestamp").isNotNull())
        .select(*A.ARRIVAL_COLUMNS)
    )


def read_speed_fact(spark: SparkSession, silver_root: str) -> DataFrame:
    return spark.read.schema(SPEED_FACT_SCHEMA).parquet(_path(silver_root, "fact_vehicle_speed")).select(*P.FACT_SPEED_COLUMNS)


def _date_filter(dates: list, column: str = "date_key"):
    known = [d for d in dates if d is not None]
    cond = F.col(column).isin(*known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond


def run_daily(spark: SparkSession, positions: DataFrame, stops: DataFrame, trips: DataFrame, stop_times: DataFrame,
              silver_root: str, run_date: dt.date, gap_minutes: int = A.DEBOUNCE_GAP_MINUTES) -> None:
    """Add the pings ingested the day before ``run_date`` to silver, idempotently.

    ``positions`` is all of bronze as typed rows (``sources.landed.vehicle_positions``
    makes them from landed JSON), of which only that ``_ingest_date`` partition is read.  New pings are
    those the ping ledger lacks (NULLs compare equal; only the ledger's
    partitions for the batch's dates are read).  The speed fact is then rebuilt
    for each touched date from the ledger, and arrivals for each touched date
    and the day after (a late ping can end or start a visit across
    midnight), reading one day of context before.  Partitions are replaced
    by dynamic overwrite, so re-running a date changes nothing; each replaced
    arrival date keeps one placeholder row (read through ``read_arrivals``).
    """
    ingest_date = run_date - dt.timedelta(days=1)
    write_dimensions(silver_root, stops, trips, stop_times)
    batch = _dated_pings(positions.where(F.col("_ingest_date") == F.lit(ingest_date)))
    # The dates one ingest day touches: a handful, so they steer partition pruning.  Repeated pings add none.
    dates = [r["date_key"] for r in batch.select("date_key").distinct().collect()]
    if not dates:
        return
    ledger_path = _path(silver_root, "ping_ledger")
    known = table_exists(spark, ledger_path)
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(_date_filter(dates)) if known else None
    _write_ledger(batch, ledger_path, seen)

    ledger = spark.read.parquet(ledger_path).where(_date_filter(dates))
    fact_path = _path(silver_root, "fact_vehicle_speed")
    _write_speed_fact(ledger, fact_path, replace="dynamic")

    touched = sorted({d for d in dates if d is not None} | {d + dt.timedelta(days=1) for d in dates if d is not None})
    if not touched:
        return
    context = sorted(set(touched) | {d - dt.timedelta(days=1) for d in touched})
    fact = spark.read.parquet(fact_path).where(F.col("date_key").isin(*context))
    arrivals = _arrivals_from_fact(spark, silver_root, fact).where(F.col("date_key").isin(*touched))
    # One placeholder row per touched date (without an arrival time, which every arrival has)
    # makes dynamic overwrite replace the date even when all its arrivals are gone.
    placeholders = spark.createDataFrame([(d,) for d in touched], "date_key date")
    replaced = arrivals.unionByName(placeholders, allowMissingColumns=True)
    write_by_date(replaced, _path(silver_root, "fact_stop_arrival"), replace="dynamic")


def gold_reports(fact: DataFrame, arrivals: DataFrame, stops: DataFrame) -> dict[str, DataFrame]:
    """The three published reports, by table name."""
    return {
        "agg_speed_hourly": R.speed_range_hourly(fact),
        "agg_arrivals_daily": R.headway_daily(arrivals),
        "inferred_schedule": R.inferred_schedule(A.trip_sequence(arrivals), stops),
    }


def publish_gold_parquet(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Recompute the gold reports over all silver history and replace them under ``gold_root``.

    Returns one row per table with its published row count.
    """
    reports = gold_reports(
        read_speed_fact(spark, silver_root), read_arrivals(spark, silver_root),
        read_dimension(spark, silver_root, "stops"),
    )
    counts = []
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(_path(gold_root, name))
        counts.append(
            spark.read.parquet(_path(gold_root, name)).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_gold(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A published report as stored.  Serving queries filter it, so a route's answer reads no pings."""
    return spark.read.parquet(_path(gold_root, name))


def publish_gold_jdbc(spark: SparkSession, reports: dict[str, DataFrame], url: str, properties: dict[str, str],
                      schema: str = "gold") -> Callable[[str], DataFrame]:
    """Overwrite ``schema.<name>`` for each report over JDBC; returns a reader for the published tables."""
    for name, df in reports.items():
        jdbc.write_table(df, url, f"{schema}.{name}", properties)
    return lambda name: jdbc.read_table(spark, url, f"{schema}.{name}", properties)


# SQL views over the written tables: what each reads, its columns, and which rows count.
SILVER_VIEWS = {
    **{name: (f"dim_{name}", TABLE_SCHEMAS[name].names, "true") for name in DIMENSIONS},
    "fact_vehicle_speed": ("fact_vehicle_speed", P.FACT_SPEED_COLUMNS, "true"),
    "fact_arrivals": ("fact_stop_arrival", A.ARRIVAL_COLUMNS, "arrival_timestamp IS NOT NULL"),
}


def expose_silver(spark: SparkSession, silver_root: str, database: str | None = None) -> list[str]:
    """Make the written silver tables queryable by name: stops, trips, stop_times, fact_vehicle_speed, fact_arrivals.

    The views read the stored files each time they are queried, so they show
    new contents as soon as a job has replaced a table.  They belong to the
    session, or with ``database`` to that database of the catalog, where
    every session and BI tool on the same metastore finds them.  A table
    without any row has no files to take columns from: expose it again once it
    is filled.  Returns the views' names.
    """
    schemas = {"fact_vehicle_speed": SPEED_FACT_SCHEMA, "fact_arrivals": ARRIVAL_FACT_SCHEMA}
    for name, (table, columns, rows) in SILVER_VIEWS.items():
        path = _path(silver_root, table)
        if table_exists(spark, path):
            listed = ", ".join(f"`{c}`" for c in columns)
            body = f"SELECT {listed} FROM parquet.`{path.replace('`', '``')}` WHERE {rows}"
        else:
            fields = spark.createDataFrame([], schemas.get(name, TABLE_SCHEMAS.get(name))).schema
            body = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields) + " WHERE false"
        kind, prefix = ("VIEW", f"`{database}`.") if database else ("TEMPORARY VIEW", "")
        spark.sql(f"CREATE OR REPLACE {kind} {prefix}`{name}` AS {body}")
    return list(SILVER_VIEWS)
