"""Next-period death-rate forecast from the feature table.

A pooled linear model of the three previous rates, and so of their mean and differences, is fitted on feature rows that have them and a known
death rate.  Its Huber loss keeps the few very high rates from setting the weights for all others.  It then
predicts the period after each entity's latest row.  Where a previous rate is unknown, the ones before it
move up and the earliest known one is repeated; entities without any finite rate get no forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.panel import finite
from strata.plans.gold import gold_features
from strata.presets import RATE_MEASURE as RATE

FEATURES = ("lag1", "lag2", "lag3")
LEAST_ROWS = 5  # a model of three weights, an intercept and a scale


def _previous(*newest_first: str) -> list[Column]:
    """The three latest known rates among the given columns, the earliest repeated where there are fewer."""
    known = F.array_compact(F.array(*[finite(F.col(c)) for c in newest_first]))
    return [F.get(known, F.least(F.lit(k), F.size(known) - 1)).alias(name) for k, name in enumerate(FEATURES)]


def fit(rows: DataFrame, reg_param: float = 1e-6) -> PipelineModel:
    """The model of a feature table's death rates; fails when fewer than LEAST_ROWS rows can teach it."""
    known = rows.select(finite(F.col(RATE)).alias("label"), *[finite(F.col(f"{RATE}_{lag}")).alias(lag) for lag in FEATURES]).dropna()
    found = known.limit(LEAST_ROWS).count()
    if found < LEAST_ROWS:
        raise ValueError(f"a forecast needs {LEAST_ROWS} death rates with three before them; the table has {found}")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, LinearRegression(loss="huber", regParam=reg_param, labelCol="label")]).fit(known)


def forecast(gold: DataFrame) -> DataFrame:
    """country, forecast_year and death_rate_forecast, null for a country without a rate in its last three rows."""
    columns = ("year", RATE, f"{RATE}_lag1", f"{RATE}_lag2")
    last = gold.groupBy("country").agg(F.max_by(F.struct(*columns), "year").alias("r")).select("country", "r.*")
    coming = last.select("country", (F.col("year") + 1).alias("forecast_year"), *_previous(*columns[1:]))
    predicted = fit(gold).transform(coming.dropna()).select("country", F.col("prediction").alias("death_rate_forecast"))
    return coming.select("country", "forecast_year").join(predicted, "country", "left")


def death_rate_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's next death rate forecast from its previous ones."""
    return forecast(gold_features(spark, root))


def backtest(gold: DataFrame) -> DataFrame:
    """Held-out accuracy of the forecast: each entity's last row is hidden from training and predicted.

    One row per region plus an 'ALL' row: scored entities, mean absolute error and root mean square
    error of the predicted death rate against the actual one.  For entities whose previous rate is known,
    mae_with_last is the model's mean absolute error and last_value_mae that of repeating the rate.
    """
    last = gold.groupBy("country").agg(F.max("year").alias("_last"))
    tagged = gold.join(last, "country").withColumn("_held_out", F.col("year") == F.col("_last"))
    held = tagged.where("_held_out").select(
        "country", "who_region", finite(F.col(RATE)).alias("label"), finite(F.col(f"{RATE}_lag1")).alias("previous"),
        *_previous(*[f"{RATE}_{lag}" for lag in FEATURES])).dropna(subset=["label", *FEATURES])
    predicted = fit(tagged.where("NOT _held_out")).transform(held)
    err = predicted.withColumn("_e", F.col("prediction") - F.col("label"))
    stats = [
        F.count_distinct("country").alias("entities"),
        F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.avg(F.when(F.col("previous").isNotNull(), F.abs("_e"))).alias("mae_with_last"),
        F.avg(F.abs(F.col("previous") - F.col("label"))).alias("last_value_mae"),
    ]
    per_region = err.groupBy("who_region").agg(*stats)
    overall = err.agg(*stats).select(F.lit("ALL").alias("who_region"), "entities", "mae", "rmse", "mae_with_last", "last_value_mae")
    return per_region.unionByName(overall)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the death-rate forecast, per health region and overall."""
    return backtest(gold_features(spark, root))
