"""Elastic-net linear delay model over the regression extract."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.split import train_flag
from tarmac.sources import tables

LABEL = "Dep_delay"
PREDICTORS = ["Day", "Day_week", "Dep_time", "Origin", "Temp", "Humidity", "Cloud", "Wind", "Precipitation"]

# Settings of the production fit.
MAX_ITER = 50
REG_PARAM = 0.3
ELASTIC_NET = 0.8


def fitting_rows(sample: DataFrame) -> DataFrame:
    """Rows with the label and every predictor present (NaN counts as missing)."""
    cols = [LABEL, *PREDICTORS]
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return sample.select(*cols).where(present)


def fit_linear(train: DataFrame, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
               elastic_net: float = ELASTIC_NET) -> LinearRegressionModel:
    assembled = VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter,
                          regParam=reg_param, elasticNetParam=elastic_net)
    return lr.fit(assembled)


def linear_report(sample: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Coefficients, intercept, and training and held-out fit of the linear model.

    One row per term: each predictor's coefficient, 'intercept', then
    'train_rmse', 'train_r2', 'test_rmse', 'test_r2', 'train_rows', 'test_rows'.
    The split is a repeatable 70/30 hash of the row values.
    """
    rows = fitting_rows(sample)
    flag = train_flag([LABEL, *PREDICTORS], train_share, salt="linear")
    train, test = rows.where(flag), rows.where(~flag)
    model = fit_linear(train)
    assembler = VectorAssembler(inputCols=PREDICTORS, outputCol="features")
    held_out = model.evaluate(assembler.transform(test))
    summary = model.summary
    terms = list(zip(PREDICTORS, model.coefficients.toArray().tolist()))
    terms += [
        ("intercept", float(model.intercept)),
        ("train_rmse", float(summary.rootMeanSquaredError)),
        ("train_r2", float(summary.r2)),
        ("test_rmse", float(held_out.rootMeanSquaredError)),
        ("test_r2", float(held_out.r2)),
        ("train_rows", float(summary.numInstances)),
        ("test_rows", float(held_out.numInstances)),
    ]
    return sample.sparkSession.createDataFrame(terms, "term string, value double")


def coefficient_row(report: DataFrame) -> DataFrame:
    """The nine coefficients as one row with a column per predictor."""
    return report.where(F.col("term").isin(PREDICTORS)).groupBy().pivot("term", PREDICTORS).agg(
        F.first("value")
    )


def store_coefficients(report: DataFrame, jdbc_url: str, table: str = "flight_ml",
                       properties: dict | None = None) -> None:
    """Append the coefficients as one database row."""
    coefficient_row(report).write.jdbc(jdbc_url, table, mode="append", properties=properties or {})


def run_linear_report(spark: SparkSession, root: str) -> DataFrame:
    return linear_report(tables.read_table(spark, root, tables.REGRESSION))
