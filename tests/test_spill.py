"""Ordered scans keep repeated rows in step when their sorts spill to disk."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from transitflow.operators.ordered import day_bucket, previous_values

FORCED_SPILL = "spark.shuffle.spill.numElementsForceSpillThreshold"


def test_previous_values_of_repeated_rows_with_spilling_sorts(spark):
    # Made-up reports: 500 vehicles, two days, ten identical rows each day.
    rows = spark.range(10_000).selectExpr(
        "id % 500 AS k", "timestamp_micros(1704103200000000 + 86400000000 * (id DIV 500 % 2)) AS t"
    )
    plain = rows.withColumn("prev_t", F.lag("t").over(Window.partitionBy("k").orderBy("t")))
    settings = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().conf()
    settings.set(FORCED_SPILL, "7")
    try:
        found = previous_values(rows, ["k"], ["t"], ["t"], day_bucket("t")).groupBy("k", "t", "prev_t").count().collect()
    finally:
        settings.remove(FORCED_SPILL)
    assert sorted(map(str, found)) == sorted(map(str, plain.groupBy("k", "t", "prev_t").count().collect()))
