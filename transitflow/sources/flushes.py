"""Bronze as many small flushes that are merged into few files.

Every write of a feed job is a flush, and each flush of an ingest date is one
file.  A merge writes new files and then names the ones they replace in a log;
a file counts from the moment the log has it until the log replaces it.  So a
merge that stops anywhere has changed nothing that readers see, and flushes may
arrive while it runs.

Below the table's folder, ``files`` holds the data (a folder per batch, then per
ingest date) and ``replaced`` the log.  Replaced files stay where they are;
``replaced_files`` lists them for whoever clears the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitflow.plans.workspace import checkpoint_root
from transitflow.sources.tables import TABLE_SCHEMAS

TARGET_BYTES = 128 * 1024 * 1024
_LOG_SCHEMA = "batch string, file string"


def _files(table: str) -> str:
    return f"{table.rstrip('/')}/files"


def _log(table: str) -> str:
    return f"{table.rstrip('/')}/replaced"


def _name(path: Column) -> Column:
    """A file's batch, date and name, which tell it from all others however its path is written."""
    return F.regexp_extract(path, "batch=[^/]+/_ingest_date=[^/]+/[^/]+$", 0)


def append_flushes(rows: DataFrame, table: str) -> None:
    """Add rows to the table, one file for each ingest time (``_ingest_ts``) of an ingest date."""
    flush = F.concat(F.lit("flush-"), F.coalesce(F.unix_micros("_ingest_ts").cast("string"), F.lit("unknown")))
    # The rows of a flush meet in one task, which gives each batch and date a file of its own.
    dealt = rows.withColumn("batch", flush).repartition("_ingest_date", "batch")
    dealt.write.mode("append").partitionBy("batch", "_ingest_date").parquet(_files(table))


def _listed(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """All data files, and the log.  Only names and sizes are read, no contents."""
    spark.createDataFrame([], _LOG_SCHEMA).write.mode("ignore").parquet(_log(table))
    log = spark.read.schema(_LOG_SCHEMA).parquet(_log(table))
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(_files(table))
    files = found.select(_name(F.col("path")).alias("file"), "path", F.col("length").alias("bytes")).select(
        "file",
        "path",
        F.regexp_extract("file", "^batch=([^/]+)", 1).alias("batch"),
        F.regexp_extract("file", "_ingest_date=([^/]+)", 1).try_cast("date").alias("_ingest_date"),
        "bytes",
    )
    return files, log


def current_files(spark: SparkSession, table: str) -> DataFrame:
    """The files that make up the table now: file, path, batch, _ingest_date and bytes."""
    files, log = _listed(spark, table)
    finished = files.join(log.select("batch").distinct(), "batch", "left_semi").select(files.columns)
    flushes = files.where(F.col("batch").startswith("flush-"))
    return flushes.unionByName(finished).join(log, "file", "left_anti").select(files.columns)


def replaced_files(spark: SparkSession, table: str) -> DataFrame:
    """Files whose rows a finished merge has written anew, as readers no longer need them."""
    files, log = _listed(spark, table)
    return files.join(log, "file", "left_semi").select(files.columns)


def _read(spark: SparkSession, table: str, paths: list[str], schema: StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", _files(table)).parquet(*paths)


def read_flushes(spark: SparkSession, table: str, schema: StructType = TABLE_SCHEMAS["vehicle_positions"]) -> DataFrame:
    """The table's rows, each as often as it was appended, whatever has been merged."""
    paths = [r["path"] for r in current_files(spark, table).select("path").collect()]  # names only, as in any scan
    return _read(spark, table, paths, schema).select(schema.names)


def _dealt(rows: DataFrame, plan: DataFrame, outputs: int) -> DataFrame:
    """Rows with their part, those of a part together.  Whole files go to a part, so rows stay beside those they arrived with."""
    # The list of files goes to every task, as Spark can't know that it is short and would shuffle all rows to meet it.
    parts = F.broadcast(plan.select(F.col("file").alias("_file"), F.col("part").alias("_part")))
    return rows.join(parts, "_file").repartition(outputs, "_ingest_date", "_part")


def merge_flushes(
    spark: SparkSession, table: str, schema: StructType = TABLE_SCHEMAS["vehicle_positions"], target_bytes: int = TARGET_BYTES
) -> int:
    """Merge each date's small files into one for every started ``target_bytes``; returns how many were merged.

    Files of that size stay as they are, and so do dates without a new flush,
    so a late flush never rewrites a large date.  Run one merge of a table at
    a time; feed jobs may go on appending.
    """
    checkpoint_root(spark)
    small = current_files(spark, table).where(F.col("bytes") < target_bytes)
    day = Window.partitionBy("_ingest_date")
    before = F.coalesce(F.sum("bytes").over(day.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = (
        small.withColumns({
            "part": F.floor(before / target_bytes),
            "files": F.count("*").over(day),
            "fresh": F.max(F.col("batch").startswith("flush-")).over(day),
        })
        .where("files > 1 AND fresh")
        .select("file", "path", "_ingest_date", "part")
        .checkpoint()  # flushes that arrive from here on are left to the next merge
    )
    paths = [r["path"] for r in plan.select("path").collect()]
    if not paths:
        return 0
    outputs = plan.select("_ingest_date", "part").distinct().count()
    batch = f"merge-{uuid.uuid4().hex}"
    rows = _read(spark, table, paths, schema).select(*schema.names, _name(F.col("_metadata.file_path")).alias("_file"))
    _dealt(rows, plan, outputs).select(schema.names).write.partitionBy("_ingest_date").parquet(f"{_files(table)}/batch={batch}")
    # A single file appears at once or not at all, and with it the whole merge.
    plan.select(F.lit(batch).alias("batch"), "file").coalesce(1).write.mode("append").parquet(_log(table))
    return len(paths)
