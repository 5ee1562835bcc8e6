"""The movement feed as a Structured Streaming job.

Rows of the daily movement feed arrive as files.  Each micro-batch keeps the
latest row that it has for each counter and day (ties of ``loaded_at`` go to
larger departures, then arrivals) and stores only those: a late row rewrites
nothing.  From time to time a batch also takes up what some batches before it
stored, so that readers never have to merge more than a few parts.

Batch n takes up the parts of its last 2, 4, 8, ... batches when n + 1 is a
multiple of that number.  Which parts make up the feed follows from the number
of the last committed batch alone.  Stored files are never replaced, but by the
batch that wrote them: one that stops half way is run again by the stream under
the same number, so a restart neither loses nor counts anything twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.clean import latest_per_key_sorted
from skyledger.plans.traffic import with_report_date
from skyledger.sources.tables import RAW_SCHEMAS, table_path

CURRENT_COLUMNS = ["airport_code", "counter_id", "date", "departures", "arrivals",
                   "merged", "loaded_at"]
CURRENT_SCHEMA = ("airport_code string, counter_id bigint, date date, departures bigint, "
                  "arrivals bigint, merged string, loaded_at timestamp_ntz")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key_sorted(rows.repartition("counter_id"), ["counter_id", "date"],
                                 ["loaded_at", "departures", "arrivals"])


def parts(batches: int) -> list[int]:
    """The numbers of the batches whose parts make up the first ``batches``."""
    found = []
    while batches:
        found.append(batches - 1)
        batches &= batches - 1
    return found


def _stored(spark: SparkSession, out: str, numbers: list[int]) -> list[DataFrame]:
    return [spark.read.schema(CURRENT_SCHEMA).parquet(f"{out}/rows/batch={n}") for n in numbers]


def merge_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store the current rows of one micro-batch, with those of the parts that
    it takes up, and commit it."""
    spark = batch.sparkSession
    rows = with_report_date(batch).filter(F.col("date").isNotNull()).select(*CURRENT_COLUMNS)
    taken_up = sorted(set(parts(batch_id)) - set(parts(batch_id + 1)))
    rows = reduce(DataFrame.unionByName, _stored(spark, out, taken_up), rows)
    _write(_latest(rows), f"{out}/rows/batch={batch_id}")
    _write(spark.createDataFrame([(batch_id,)], "last bigint").coalesce(1), f"{out}/commits/batch={batch_id}")


def read_current(spark: SparkSession, out: str) -> DataFrame:
    """The current row of every counter and day, as of the last committed batch."""
    last = spark.read.schema("last bigint").parquet(f"{out}/commits").agg(F.max("last")).first()[0]
    found = _stored(spark, out, parts(last + 1))
    # The rows of a single part are the latest already.
    return found[0] if len(found) == 1 else _latest(reduce(DataFrame.unionByName, found))


def _folder_and_glob(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """The file source watches folders; a single file is watched through
    its folder with a file-name filter."""
    files = spark.read.parquet(source).inputFiles()
    source_uri = source.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(source_uri.split("/")[-1]) \
            and files[0].rstrip("/").split("/")[-1] == source_uri.split("/")[-1]:
        folder, name = source_uri.rsplit("/", 1)
        return folder, name
    return source, None


def run_feed(spark: SparkSession, source: str, out: str,
             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the feed from ``source`` (a folder of movement files, or one
    file) with its checkpoint and tables under ``out``; returns the query."""
    folder, name = _folder_and_glob(spark, source)
    reader = spark.readStream.schema(RAW_SCHEMAS["daily_movements"])
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, out))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_current(spark, out).groupBy("airport_code", "date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.count(F.lit(1)).alias("counters"))


def movement_feed_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily departure and arrival totals per airport after streaming the
    whole movement table through the feed."""
    from skyledger.session import scratch_path
    out = scratch_path(spark, "movement_feed")
    query = run_feed(spark, table_path(root, "daily_movements"), out)
    query.awaitTermination()
    return read_totals(spark, out)
