"""Column statistics of the regression extract.

Each statistic for every column is computed in one aggregation pass (rather
than one job per column), then unpivoted to one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.weather import observation_time
from tarmac.sources import tables

LABEL = "Dep_delay"


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _value(c: str) -> Column:
    """The column as double with NaN read as NULL."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _unpivot(row: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    entries = ", ".join(
        f"'{c}', " + ", ".join(f"`{c}__{s}`" for s in stats) for c in columns
    )
    cols = ", ".join(["column_name", *stats])
    return row.selectExpr(f"stack({len(columns)}, {entries}) AS ({cols})")


def column_profile(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric column."""
    columns = _numeric_columns(df)
    aggs = []
    for c in columns:
        v = _value(c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    return _unpivot(df.agg(*aggs), columns, ["count", "mean", "stddev", "min", "max"])


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over pairs where both are non-NULL; NULL if undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def label_correlations(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Pearson correlation of the label with every numeric column, the label included.

    ``corr`` skips rows where either side is NULL (or NaN); ``corr_null_zero``
    reads NULL as 0 over all rows. A constant side gives NULL, not an error.
    """
    columns = _numeric_columns(df)
    y = _value(label)
    aggs = []
    for c in columns:
        x = _value(c)
        aggs += [
            _pearson(x, y).alias(f"{c}__corr"),
            _pearson(F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))).alias(f"{c}__corr_null_zero"),
        ]
    return _unpivot(df.agg(*aggs), columns, ["corr", "corr_null_zero"])


def narrowest_types(df: DataFrame, missing: Sequence[str] = ("", "M")) -> DataFrame:
    """For every text column the narrowest type that fits all values, and how many values each type fits.

    ``whole`` counts 64-bit integers, ``numeric`` plain decimal numbers, ``moments`` times written
    yyyy-MM-dd HH:mm. NULL and the texts in ``missing`` are no values. One pass reads all columns.
    """
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for c in columns:
        value = F.when(~F.col(c).isin(*missing), F.col(c))
        # Whole numbers of any length look alike; a cast tells those that fit.
        kinds = {
            "filled": value.isNotNull(),
            "whole": value.rlike("^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(),
            "numeric": value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
            "moments": observation_time(value).isNotNull(),
        }
        aggs += [F.count_if(test).alias(f"{c}__{kind}") for kind, test in kinds.items()]
    counts = _unpivot(df.agg(*aggs), columns, ["filled", "whole", "numeric", "moments"])
    fits = lambda kind: F.col(kind) == F.col("filled")
    narrowest = F.when(fits("whole"), "bigint").when(fits("numeric"), "double").when(fits("moments"), "timestamp").otherwise("string")
    return counts.withColumn("narrowest", F.when(F.col("filled") > 0, narrowest))


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(tables.read_table(spark, root, tables.REGRESSION))


def run_label_correlations(spark: SparkSession, root: str) -> DataFrame:
    return label_correlations(tables.read_table(spark, root, tables.REGRESSION))


def run_text_types(spark: SparkSession, root: str) -> DataFrame:
    """Types that fit the text columns of the weather downloads."""
    return narrowest_types(tables.weather(spark, root))


# Reference SQL (DuckDB) -------------------------------------------------------------

REGRESSION_COLUMNS = [
    "Dep_delay", "Day", "Day_week", "Dep_time", "Origin", "Temp", "Humidity", "Cloud", "Wind",
    "Precipitation",
]


def _v(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_v(c)}) AS count, avg({_v(c)}) AS mean,"
    f" stddev_samp({_v(c)}) AS stddev, min({_v(c)}) AS min, max({_v(c)}) AS max"
    f" FROM regression_sample"
    for c in REGRESSION_COLUMNS
)


def _corr_sql(x: str, y: str) -> str:
    return f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 " \
           f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"


LABEL_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_corr_sql(_v(c), _v(LABEL))} AS corr,"
    f" {_corr_sql(f'coalesce({_v(c)}, 0)', f'coalesce({_v(LABEL)}, 0)')} AS corr_null_zero"
    f" FROM regression_sample"
    for c in REGRESSION_COLUMNS
)


_TEXT_COLUMNS = [f.name for f in tables.WEATHER_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
TEXT_TYPES_SQL = f"""
WITH v AS (UNPIVOT (SELECT {", ".join(_TEXT_COLUMNS)} FROM weather_obs) ON {", ".join(_TEXT_COLUMNS)} INTO NAME column_name VALUE v),
c AS (
  SELECT column_name, count(*) AS filled,
    count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS whole,
    count(*) FILTER (regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')) AS numeric,
    count(*) FILTER (regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') AND TRY_STRPTIME(v, '%Y-%m-%d %H:%M') IS NOT NULL) AS moments
  FROM v WHERE v NOT IN ('', 'M') GROUP BY ALL
)
SELECT column_name, filled, whole, numeric, moments,
  CASE filled WHEN whole THEN 'bigint' WHEN numeric THEN 'double' WHEN moments THEN 'timestamp' ELSE 'string' END AS narrowest
FROM c
"""
