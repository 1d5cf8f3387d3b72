"""Network views and checks, computed from the stored tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import network as N
from transitflow.plans.workspace import checkpoint_root
from transitflow.sources.tables import read_table

# Tables counted by table_row_counts, in the order they are reported.
COUNTED_TABLES = ("stops", "trips", "stop_times", "routes", "agency", "vehicle_positions", "landed_files", "route_pages")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def route_stop_sequence(spark: SparkSession, root: str) -> DataFrame:
    return N.route_stop_sequence(*_tables(spark, root, "stop_times", "trips", "stops", "routes"))


def network_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return N.network_integrity_check(*_tables(spark, root, "stops", "trips", "stop_times", "routes"))


def route_overlap(spark: SparkSession, root: str) -> DataFrame:
    return N.route_overlap(read_table(spark, root, "trips"), read_table(spark, root, "stop_times"))


def stop_area_components(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return N.stop_area_components(read_table(spark, root, "stops"), link_m=60.0)


def transfer_hops(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    st = read_table(spark, root, "stop_times")
    return N.transfer_hops(st, N.most_connected_stop(st))


def stop_name_groups(spark: SparkSession, root: str) -> DataFrame:
    return N.stop_name_groups(read_table(spark, root, "stops"))


def table_row_counts(spark: SparkSession, root: str, tables=COUNTED_TABLES) -> DataFrame:
    """Row count of each stored table as stored: one small aggregate per table."""
    parts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
