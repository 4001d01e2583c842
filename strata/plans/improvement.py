"""How likely each country's death rate is to fall next, by a model of its past changes.

A country's years are put in order, and each year after the first becomes a row: whether the rate fell, and what
was known before that year.  A logistic regression over the rows of all countries gives the probability of a
fall.  To check it, the same kind of model is fitted without any country's last year and asked about just those.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.panel import finite
from strata.operators.silver import clean_rows, measure_keys_of, newest_rows
from strata.presets import ENTITY, FEATURE_PRESET, PERIOD, RATE_MEASURE
from strata.session import materialize, new_work_dir
from strata.sources.published import PublishedTables
from strata.sources.tables import read_table

FEATURES = ("last_move", "move_before", "above_recent", "above_earlier", "share_fallen", "years_since")
RECENT_ROWS, EARLIER_ROWS = 3, 8


def changes(silver: DataFrame) -> DataFrame:
    """Every country's years after its first, and the one after its last, each with what was known before it.

    ``silver`` has country, year and value; only finite values count, and a year with differing ones has their
    mean.  Columns: country, year, fell (1 if the value is below the one before, else 0; null for the year to
    come), is_last (the last year with a value) and FEATURES, which come from earlier rows alone.
    """
    rates = silver.where(finite(F.col("value")).isNotNull()).groupBy(ENTITY, PERIOD).agg(F.expr("avg(DISTINCT value)").alias("value"))
    to_come = rates.groupBy(ENTITY).agg((F.max(PERIOD) + 1).alias(PERIOD), F.lit(None).cast("double").alias("value"))
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    before = lambda rows: w.rowsBetween(-rows, -1)
    # Equal ratios become equal steps; around zero the steps are those of the value itself.
    size = F.signum("value") * F.log1p(F.abs("value"))
    rows = rates.unionByName(to_come).withColumn("size", size).withColumn(
        "fell", F.when(F.col("value") < F.lag("value").over(w), 1).when(F.col("value") >= F.lag("value").over(w), 0).cast("long"))
    known = lambda column: F.coalesce(column, F.lit(0.0))
    lag = lambda k: F.lag("size", k).over(w)
    squash = lambda column: F.tanh(known(column) * 10)
    every = w.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        ENTITY, PERIOD, "fell", (F.lead("value").over(w).isNull() & F.col("value").isNotNull()).alias("is_last"),
        squash(lag(1) - lag(2)).alias("last_move"),
        squash(lag(2) - lag(3)).alias("move_before"),
        squash(lag(1) - F.avg("size").over(before(RECENT_ROWS))).alias("above_recent"),
        squash(lag(1) - F.avg("size").over(before(EARLIER_ROWS))).alias("above_earlier"),
        ((F.coalesce(F.sum("fell").over(every), F.lit(0)) + 2) / (F.count("fell").over(every) + 4)).alias("share_fallen"),
        F.log((F.col(PERIOD) - F.lag(PERIOD).over(w)).cast("double")).alias("years_since"),
        F.row_number().over(w).alias("nth"),
    ).where("nth > 1 AND (fell IS NOT NULL OR nth > 2)").drop("nth")


def fit(known: DataFrame) -> PipelineModel:
    """A model of ``fell`` by FEATURES.

    One fall and one rise without any history are added to the rows, so that there is a model for any table: with
    no other rows it says one half, and among many they carry no weight.
    """
    neutral = known.sparkSession.range(2).select(
        F.col("id").alias("fell"), *[F.lit(0.5 if name == "share_fallen" else 0.0).alias(name) for name in FEATURES])
    steps = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="known"),
        StandardScaler(inputCol="known", outputCol="features", withMean=True),
        LogisticRegression(labelCol="fell", regParam=1e-3, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(known.select("fell", *FEATURES).unionByName(neutral))


def probability_of_fall(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """country and the model's probability of a fall, for rows of ``changes``."""
    return model.transform(rows).select(ENTITY, vector_to_array("probability")[1].alias("probability"))


def publish_improvement(silver: DataFrame, out_root: str) -> PublishedTables:
    """Fit, check and save the model for the rates in ``silver`` (country, year, value).

    Published together: ``forecast`` (country, last_year, fell, held_out, next_fall), and ``models``, one row with the
    saved model's folder, the number of countries, and the mean squared errors of the held-out probabilities
    and of giving every country the share of falls before.  ``PipelineModel.load`` reads the model again.
    """
    rows = materialize(changes(silver), "changes")
    known, last = rows.where("fell IS NOT NULL AND NOT is_last"), rows.where("is_last")
    checked = probability_of_fall(fit(known), last).withColumnRenamed("probability", "held_out")
    model = fit(rows.where("fell IS NOT NULL"))
    to_come = probability_of_fall(model, rows.where("fell IS NULL")).withColumnRenamed("probability", "next_fall")
    tables = PublishedTables(silver.sparkSession, out_root)
    release = tables.begin()
    forecast = release.write("forecast", last.select(ENTITY, F.col(PERIOD).alias("last_year"), "fell").join(checked, ENTITY).join(to_come, ENTITY))
    folder = f"{tables.root}/models/{release.id}"
    model.save(folder)
    share = known.agg(F.coalesce(F.avg("fell"), F.lit(0.5))).first()[0]
    error = lambda guess: F.avg((guess - F.col("fell")) ** 2)
    release.write("models", forecast.agg(
        F.lit(folder).alias("folder"), F.count("*").alias("countries"), error(F.col("held_out")).alias("held_out_error"),
        error(F.lit(share)).alias("baseline_error")))
    release.publish()
    return tables


def improvement_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per country: whether its death rate fell last, how likely that was, and how likely the next fall is."""
    preset = [p for p in FEATURE_PRESET if p.measure == RATE_MEASURE]
    rows = newest_rows(read_table(spark, root, "bronze_rows"), read_table(spark, root, "bronze_manifest"), [p.dataset_name for p in preset])
    return publish_improvement(clean_rows(rows, measure_keys_of(preset)), new_work_dir(spark, "improvement")).read("forecast")
