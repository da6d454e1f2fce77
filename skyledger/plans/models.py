"""Learned models over observations: condition group classifier and next-hour forecast.

Both train with Spark ML on features built by ordinary DataFrame operations,
so feature building and training scale with the cluster. Hold-out sets are
chosen by a hash of a stable key, so reruns split the data identically.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLASSIFIER_FEATURES = (
    "main_temp", "main_feels_like", "main_temp_min", "main_temp_max", "main_pressure", "main_humidity",
    "visibility", "wind_speed", "wind_deg", "clouds_all", "coord_lat",
)
HOLD_OUT_PERCENT = 20


def _held_out(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(100)) < HOLD_OUT_PERCENT


def condition_classifier(accepted: DataFrame, trees: int = 30, depth: int = 8, seed: int = 7) -> DataFrame:
    """Train on 80% of messages; return every message with its actual and predicted condition group.

    Messages with equal measurements are all held out or all trained on.
    """
    data = accepted.select(
        "id", *[F.col(c).cast("double").alias(c) for c in CLASSIFIER_FEATURES],
        F.col("conditions")[0]["main"].alias("condition_group"),
    ).withColumn("held_out", _held_out(F.concat_ws("|", *CLASSIFIER_FEATURES)))
    label = StringIndexer(inputCol="condition_group", outputCol="label", handleInvalid="keep")
    features = VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="features", handleInvalid="skip")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    model = Pipeline(stages=[label, features, forest]).fit(data.where(~F.col("held_out")))
    names = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=model.stages[0].labels)
    scored = names.transform(model.transform(data))
    return scored.select(
        "id", "held_out", "condition_group", "predicted_group",
        (F.col("condition_group") == F.col("predicted_group")).alias("correct"),
    )


def _lagged(observations: DataFrame, lags: int) -> DataFrame:
    """Each observation with the temperatures and hour gaps of the ``lags`` before it.

    Neighbours are taken within a place and UTC day, to which the day before is
    added: so a window holds two days of one place, however hot the place.
    """
    w = Window.partitionBy("name", "sys_country", "_day").orderBy("dt")
    day = F.floor(F.col("dt") / 86400)
    out = observations.select(
        "name", "sys_country", "dt", F.col("main_temp").alias("temp"), F.explode(F.array(day, day + 1)).alias("_day")
    )
    for k in range(1, lags + 1):
        out = out.withColumn(f"lag{k}", F.lag("temp", k).over(w)).withColumn(
            f"gap{k}", (F.col("dt") - F.lag("dt", k).over(w)) / 3600.0
        )
    out = out.where(F.col("_day") == day).drop("_day")
    angle = 2 * 3.141592653589793 * F.pmod(F.col("dt"), F.lit(86400)) / 86400
    return out.withColumn("hod_sin", F.sin(angle)).withColumn("hod_cos", F.cos(angle))


def temperature_forecast(observations: DataFrame, lags: int = 1) -> DataFrame:
    """Per place, the temperature one hour after its latest observation.

    A linear model on the previous ``lags`` temperatures of the same place, their distances in hours and the time of day is trained outside a
    hashed 20% hold-out; ``holdout_mae`` and ``persistence_mae`` (repeating the
    previous temperature) on the hold-out are attached to every row.
    """
    # Repeated payloads would tie and make the hold-out too easy. The result is stored, since
    # training, testing and forecasting would each parse all messages again.
    observations = observations.groupBy("name", "sys_country", "dt").agg(F.avg("main_temp").alias("main_temp")).checkpoint()
    inputs = [f"lag{k}" for k in range(1, lags + 1)] + [f"gap{k}" for k in range(1, lags + 1)] + ["hod_sin", "hod_cos"]
    rows = _lagged(observations, lags).dropna(subset=inputs).withColumn(
        "_test", _held_out(F.concat_ws("|", "name", "sys_country", F.col("dt").cast("string")))
    )
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="temp", regParam=0.01).fit(
        assembler.transform(rows.where(~F.col("_test")))
    )
    test = model.transform(assembler.transform(rows.where(F.col("_test"))))
    errors = test.agg(
        F.avg(F.abs(F.col("prediction") - F.col("temp"))).alias("holdout_mae"),
        F.avg(F.abs(F.col("lag1") - F.col("temp"))).alias("persistence_mae"),
    )
    # The newest observation of each place becomes lag 1 of a point one hour later.
    latest = observations.groupBy("name", "sys_country").agg(F.max("dt").alias("_last"))
    recent = _lagged(
        observations.join(latest, ["name", "sys_country"]).where(F.col("dt") > F.col("_last") - 86400).drop("_last"),
        lags - 1,
    ).join(latest, ["name", "sys_country"]).where(F.col("dt") == F.col("_last"))
    shifted = recent.select(
        "name", "sys_country", (F.col("dt") + 3600).alias("dt"),
        F.col("temp").alias("lag1"), F.lit(1.0).alias("gap1"),
        *[F.col(f"lag{k - 1}").alias(f"lag{k}") for k in range(2, lags + 1)],
        *[(F.col(f"gap{k - 1}") + 1.0).alias(f"gap{k}") for k in range(2, lags + 1)],
    ).dropDuplicates(["name", "sys_country"])
    angle = 2 * 3.141592653589793 * F.pmod(F.col("dt"), F.lit(86400)) / 86400
    point = shifted.withColumn("hod_sin", F.sin(angle)).withColumn("hod_cos", F.cos(angle)).dropna(subset=inputs)
    forecast = model.transform(assembler.transform(point))
    return forecast.crossJoin(F.broadcast(errors)).select(
        "name", F.col("sys_country").alias("country"),
        F.col("dt").alias("forecast_dt"),
        F.col("lag1").alias("last_temp"),
        F.col("prediction").alias("forecast_temp"),
        "holdout_mae", "persistence_mae",
    )
