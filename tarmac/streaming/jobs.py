"""Structured Streaming jobs over flight and weather files as they land.

Every job reads a landing folder as a file stream (oldest files first), keeps
its progress in a checkpoint folder on shared storage, and writes through a
sink that is idempotent per micro-batch, so a stop and restart neither skips
nor repeats a batch:

* reports (heatmap, cause series) are streaming aggregations whose running
  state lives in the checkpoint; no watermark is set because rows landing
  months late must still count. Their state is one row per cell or per
  (date, carrier), bounded by the calendar, not by the data volume;
* the feature table appends through the file sink, whose commit log makes
  each batch's files appear exactly once;
* the deduplicated flight store and the weather enrichment merge each batch
  with ``foreachBatch`` into folders keyed by the batch id, so a replayed batch
  overwrites its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.clock import wall_seconds
from tarmac.functions.weather import MATCH_FIELDS
from tarmac.plans.enrichment import FLIGHT_ID_COLUMNS, match_weather, typed_reports, with_departure
from tarmac.plans.features import FEATURE_COLUMNS, feature_rows
from tarmac.plans.ingest import BATCH_COLUMN, merge_into_store, read_store
from tarmac.plans.reports import daily_causes, delay_heatmap
from tarmac.sources import tables

# Folders by month of the weather enrichment, and the month of flights without a departure time.
MONTH = "_month"
NO_MONTH = "none"
# What the weather enrichment keeps of a flight, and the mark of a departure that is matched once more.
EVENT_COLUMNS = [*FLIGHT_ID_COLUMNS, "period"]
AGAIN = "again"
# Width of the cells of time in which late reports look for earlier flights.
CELL_SECONDS = 3600
# Files that one batch takes together. Every batch has a cost of its own, so their number follows the data, not the files.
BATCH_BYTES = 1 << 30


def flight_stream(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Flight files landing in ``landing_dir``, read as a stream, oldest first."""
    return (
        spark.readStream.schema(tables.FLIGHT_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )


def weather_stream(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Weather files landing in ``landing_dir``, read as a stream, oldest first."""
    return (
        spark.readStream.schema(tables.WEATHER_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )


def _start(writer, checkpoint_dir: str, once: bool):
    """Start a stream with its checkpoint; with ``once`` process what has landed and stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(availableNow=True)
    handle = writer.start()
    if once:
        handle.awaitTermination()
    return handle


def _snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_heatmap(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                   once: bool = True):
    """Keep the weekday-by-hour heatmap current; each batch rewrites the whole (small) table."""
    writer = (
        delay_heatmap(flight_stream(spark, landing_dir))
        .writeStream.outputMode("complete").foreachBatch(_snapshot(output_dir))
    )
    return _start(writer, checkpoint_dir, once)


def stream_daily_causes(spark: SparkSession, landing_dir: str, output_dir: str,
                        checkpoint_dir: str, once: bool = True):
    """Keep the daily cause series current; late rows update their own date's row."""
    writer = (
        daily_causes(flight_stream(spark, landing_dir))
        .writeStream.outputMode("complete").foreachBatch(_snapshot(output_dir))
    )
    return _start(writer, checkpoint_dir, once)


def stream_feature_table(spark: SparkSession, landing_dir: str, output_dir: str,
                         checkpoint_dir: str, once: bool = True):
    """Append each landing's feature rows (with their landed_at) to the feature table."""
    writer = (
        feature_rows(flight_stream(spark, landing_dir), keep=["landed_at"])
        .writeStream.outputMode("append").format("parquet").option("path", output_dir)
    )
    return _start(writer, checkpoint_dir, once)


def stream_flight_store(spark: SparkSession, landing_dir: str, store_dir: str,
                        checkpoint_dir: str, once: bool = True):
    """Merge every landing batch into the deduplicated flight store, exactly once."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_store(batch, store_dir, f"{batch_id:012d}", tables.FLIGHT_RECORD_KEY)

    writer = flight_stream(spark, landing_dir).writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_dir, once)


def _by_month(df: DataFrame, time: str) -> DataFrame:
    """Rows with ``_month``, the month of ``time`` as text; rows without a time have a month of their own."""
    month = F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(NO_MONTH))
    return df.withColumn(MONTH, month)


def _replace_months(df: DataFrame, path: str, *more: str) -> None:
    """Write month folders, replacing those that ``df`` has rows for; large months are split over tasks."""
    writer = df.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH, *more).parquet(path)


def _month_ends(reports: DataFrame) -> DataFrame:
    """The first and the last report of every station and month."""
    report = F.struct("periodw", "weather")
    single = reports.groupBy("station", MONTH, "periodw").agg(F.min("weather").alias("weather"))
    return single.groupBy("station", MONTH).agg(F.min(report).alias("first"), F.max(report).alias("last"))


def _ends_as_reports(ends: DataFrame) -> DataFrame:
    return ends.select("station", MONTH, F.inline(F.array("first", "last")))


def affected_months(flown: DataFrame, before: DataFrame, after: DataFrame) -> list[str]:
    """Months with flights whose nearest report may have changed with the ends of some station's months.

    A month's first or last report can be the nearest one as far as the station's next months with
    reports on either side, these included. ``flown`` has the months to choose from.
    """
    near = Window.partitionBy("station").orderBy(MONTH)
    spans = after.select("*", F.lag(MONTH).over(near).alias("since"), F.lead(MONTH).over(near).alias("until"))
    same = ["station", MONTH, "first", "last"]
    changed = spans.join(before.select(*same), same, "left_anti").select("since", "until").distinct()
    reached = (F.col("since").isNull() | (F.col(MONTH) >= F.col("since"))) & (F.col("until").isNull() | (F.col(MONTH) <= F.col("until")))
    # Both sides have a few rows: months, and pairs of months.
    found = flown.select(MONTH).distinct().where(F.col(MONTH) != NO_MONTH).join(changed, reached, "left_semi")
    return [row[0] for row in found.collect()]


def _cell(time: str) -> Column:
    return F.floor(wall_seconds(time) / CELL_SECONDS).alias("cell")


def changed_departures(flown: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct (Origin, period) of ``flown`` whose nearest report may be one of the ``fresh`` reports.

    No other report lies between such a departure and the fresh one. The fresh one is therefore in the same cell of
    time or in the next cell with reports on either side. The windows hold one row for each cell, not each report.
    """
    flown = flown.where("period is not null").select("Origin", "period").distinct()
    known = reports.select("station", _cell("periodw"), "fresh", F.lit(False).alias("flown"))
    wanted = flown.select(F.col("Origin").alias("station"), _cell("period"), F.lit(None).cast("boolean").alias("fresh"), F.lit(True).alias("flown"))
    cells = known.union(wanted).groupBy("station", "cell").agg(F.max("fresh").alias("fresh"), F.max("flown").alias("flown"))
    fresh = [F.col("fresh")]
    for order in (F.asc("cell"), F.desc("cell")):
        earlier = Window.partitionBy("station").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        fresh.append(F.last("fresh", ignorenulls=True).over(earlier))
    near = cells.select("station", "cell", "flown", F.array_max(F.array(*fresh)).alias("near")).where("flown and near")
    same = (F.col("Origin") == F.col("station")) & (_cell("period") == F.col("cell"))
    return flown.join(near, same, "left_semi")


def stream_weather_enrichment(spark: SparkSession, flight_landing: str, weather_landing: str,
                              work_dir: str, once: bool = True):
    """Keep every flight matched to its nearest origin report as both streams land.

    Both streams are read as one, so batches apply one at a time. Flights and reports are logged by
    month of departure or report. A small index holds the first and last report of each station and
    month. With it a month can be matched without reading any other, for the nearest report outside a
    month is the end of another month.

    A batch matches its own flights, and once more those departures of earlier batches that its reports
    may be nearest to. These matches are kept beside the earlier ones, and :func:`read_enrichment` takes
    the latest. A report that lands late therefore finds the flights it changes, and no others are
    written again. A repeated batch replaces its own folders with the same rows.
    """
    flights_log, reports_log = f"{work_dir}/flights_log", f"{work_dir}/reports_log"
    events = with_departure(flight_stream(spark, flight_landing)).select(*EVENT_COLUMNS)
    typed = typed_reports(weather_stream(spark, weather_landing)).where("station is not null and periodw is not null")
    typed = typed.select("station", "periodw", F.struct(*MATCH_FIELDS).alias("weather"))
    flight_type, report_type = events.schema, typed.schema
    ends_type = _month_ends(_by_month(spark.createDataFrame([], report_type), "periodw")).schema
    # Only the columns in use are read from the landed files.
    flights = events.select(F.struct("*").alias("flight"), F.lit(None).cast(report_type).alias("report"))
    reports = typed.select(F.lit(None).cast(flight_type).alias("flight"), F.struct("*").alias("report"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        for side, time, path in (("flight", "period", flights_log), ("report", "periodw", reports_log)):
            rows = batch.where(F.col(side).isNotNull()).select(f"{side}.*")
            _replace_months(_by_month(rows, time).withColumn(BATCH_COLUMN, F.lit(batch_id)), path, BATCH_COLUMN)

        is_fresh = F.col(BATCH_COLUMN) == batch_id
        logged_flights = _read_log(spark, flights_log, flight_type).where(F.col(BATCH_COLUMN) <= batch_id)
        logged_reports = _read_log(spark, reports_log, report_type).where(F.col(BATCH_COLUMN) <= batch_id)
        fresh = logged_reports.where(is_fresh)
        before = _read_or_empty(spark, f"{work_dir}/month_ends/{batch_id - 1}", ends_type)
        index = f"{work_dir}/month_ends/{batch_id}"
        _month_ends(_ends_as_reports(before).unionByName(fresh.drop(BATCH_COLUMN))).write.mode("overwrite").parquet(index)
        after = spark.read.schema(ends_type).parquet(index)

        touched = logged_flights.where(is_fresh).select(MONTH).union(fresh.select(MONTH)).distinct()
        months = {row[0] for row in touched.collect()} | set(affected_months(logged_flights, before, after))
        chosen = F.col(MONTH).isin(sorted(months))
        known = logged_reports.where(chosen).withColumn("fresh", is_fresh).drop(BATCH_COLUMN)
        known = known.unionByName(_ends_as_reports(after).withColumn("fresh", F.lit(False)))
        changed = changed_departures(logged_flights.where(chosen & ~is_fresh), known)
        new = logged_flights.where(is_fresh).select(*EVENT_COLUMNS, F.lit(False).alias(AGAIN))
        wanted = new.unionByName(changed.withColumn(AGAIN, F.lit(True)), allowMissingColumns=True)
        matched = match_weather(wanted, known.select("station", "periodw", "weather.*"), "left")
        matched.write.mode("overwrite").parquet(f"{work_dir}/result/{BATCH_COLUMN}={batch_id}")

    writer = flights.unionByName(reports).writeStream.foreachBatch(apply)
    return _start(writer, f"{work_dir}/checkpoint", once)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that an earlier batch may have written, or no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Only a folder that does not exist yet is empty; any other fault must stop the batch.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every logged row with its month and batch id, whose types are given rather than inferred."""
    folders = [T.StructField(MONTH, T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())]
    return _read_or_empty(spark, path, T.StructType([*schema.fields, *folders]))


# Reading the results ------------------------------------------------------------------


def read_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir)


def read_feature_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select(*FEATURE_COLUMNS, "landed_at")


def read_flight_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_store(spark, store_dir, tables.FLIGHT_RECORD_KEY).select(
        *tables.FLIGHT_COLUMNS, "copies"
    )


def read_enrichment(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every flight with the latest match of its departure."""
    rows, found = spark.read.parquet(f"{work_dir}/result"), ["periodw", "time_diff", *MATCH_FIELDS]
    latest = rows.where(AGAIN).groupBy("Origin", "period").agg(F.max(F.struct(BATCH_COLUMN, *found)).alias("latest"))
    joined = rows.where(~F.col(AGAIN)).join(latest, ["Origin", "period"], "left")
    newer = F.col("latest")[BATCH_COLUMN] > F.col(BATCH_COLUMN)
    return joined.select(*EVENT_COLUMNS, *(F.when(newer, F.col("latest")[c]).otherwise(F.col(c)).alias(c) for c in found))
