"""Scoring typed delay requests with the saved forest, and the weather-aware forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import holiday_distance, safe_date, weekday_number
from tarmac.models import forest
from tarmac.models.trees import ForestModel
from tarmac.plans.enrichment import enriched_features
from tarmac.plans.features import FEATURE_COLUMNS, route_distances
from tarmac.session import new_work_dir
from tarmac.sources import tables


def _code(c: str):
    return F.upper(F.trim(F.col(c)))


def request_inputs(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Model inputs of each request: date parts, weekday, holiday distance, route distance.

    Codes are trimmed and upper-cased. A missing year takes the UTC year of the
    request time. Route distance is the mean recorded distance of the route;
    a route without one takes the mean over all flights, and a route never flown is flagged.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    year = F.coalesce(F.col("flyear"), F.year(utc_day))
    typed = requests.select(
        "request_id", "flmonth", "fldate", "fldept",
        year.alias("year"),
        _code("flac").alias("Reporting_Airline"),
        _code("flor").alias("Origin"),
        _code("ffdest").alias("Dest"),
    ).withColumn("day", safe_date("year", "flmonth", "fldate"))
    valid = (
        F.col("day").isNotNull()
        & F.col("fldept").between(0, 24)
        & F.col("flmonth").isNotNull() & F.col("fldate").isNotNull() & F.col("fldept").isNotNull()
        & F.col("Reporting_Airline").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    )
    routes = route_distances(flights).select(
        "Origin", "Dest", F.col("distance").alias("route_distance")
    ).withColumn("flown", F.lit(True))
    overall = flights.agg(F.avg("Distance")).first()[0]
    joined = typed.join(routes, ["Origin", "Dest"], "left").withColumn(
        "overall_distance", F.lit(overall).cast("double")
    )
    return joined.select(
        "request_id",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.col("flmonth").cast("double").alias("Month"),
        F.col("fldate").cast("double").alias("DayofMonth"),
        F.when(valid, weekday_number("day")).alias("DayOfWeekInt"),
        F.when(valid, holiday_distance("day")).alias("HDays"),
        F.col("fldept").cast("double").alias("CRSDepTime"),
        "Reporting_Airline", "Origin", "Dest",
        F.coalesce("route_distance", "overall_distance").alias("Distance"),
        F.col("flown").isNull().alias("unknown_route"),
    )


def score_requests(model: ForestModel, requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Predicted departure delay (two decimals) for every valid request; NULL otherwise."""
    inputs = request_inputs(requests, flights).withColumn(
        "DayOfWeek", F.col("DayOfWeekInt").cast("double")
    )
    valid = inputs.where("valid")
    scored = model.transform(valid.fillna({"HDays": 0.0})).select(
        "request_id", F.round("prediction", 2).alias("prediction")
    )
    return inputs.join(scored, "request_id", "left").select(
        "request_id", "valid", F.col("DayOfWeekInt").alias("DayOfWeek"), "HDays", "Distance",
        "unknown_route", "prediction",
    )


def run_request_scoring(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Score every request with the forest that :func:`tarmac.models.forest.run_forest_training` saved.

    Fails when no model is saved for ``root`` or in ``model_dir``.
    """
    model = ForestModel.load(spark, model_dir or forest.default_model_dir(spark, root))
    return score_requests(
        model, tables.read_table(spark, root, tables.REQUESTS), tables.flights(spark, root)
    )


def weather_comparison(
    flights: DataFrame, weather: DataFrame, num_trees: int = forest.NUM_TREES, max_depth: int = forest.MAX_DEPTH
) -> tuple[DataFrame, DataFrame]:
    """Held-out flights scored with and without departure weather, and the errors of both forests."""
    rows = enriched_features(flights, weather).where(F.col("Distance").isNotNull())
    scored, errors, _ = forest.compared(rows, forest.WEATHER_INPUTS, FEATURE_COLUMNS, num_trees, max_depth)
    return scored.where("not is_train").select(forest.LABEL, "prediction", "base_prediction"), errors


def run_weather_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of both forests; their errors are written as JSON under the shared folder."""
    both, metrics = weather_comparison(tables.flights(spark, root), tables.weather(spark, root))
    metrics.write.json(new_work_dir(spark, "weather-model-report"))
    return both
