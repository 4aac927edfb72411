"""Imputation of missing values in the cinema feed: seat counts and the film institute (INCAA) flag."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join
from feedloom.operators.quantiles import median_by_key
from feedloom.plans.feeds import read_cinemas
from feedloom.plans.learning.training import filter_by_role, role, save_model
from feedloom.register import INCAA_YES
from feedloom.scratch import materialize
from feedloom.sources.warehouse import Warehouse

SEAT_MODEL = "seat_model"
FLAG_MODEL = "incaa_model"

# Seat counts above this are treated as data errors.
MAX_SEATS = 20_000

# Fallback for when the training set is empty.
_TYPICAL_SEATS_PER_SCREEN = 200

# Feature hashing keeps the model size fixed regardless of cardinality and handles unseen values.
_FEATURES = ("sector_key", "sector_again", "category_key", "log_screens")
_HASH_SIZE = 256

# Default cap on the screen count feature, so that a mistyped value cannot skew the fit.
MAX_SCREENS = 30

# Floating-point sums across tasks vary slightly between runs; rounding keeps the predictions reproducible.
_DIGITS = 4


def predict_seats(model: PipelineModel, cinemas: DataFrame) -> DataFrame:
    """Add ``predicted_butacas`` to cinemas that have at least one screen."""
    seats_per_screen = F.exp(F.least("prediction", F.lit(math.log(MAX_SEATS))))
    seats = F.greatest(
        F.round(seats_per_screen, _DIGITS) * F.col("pantallas"), F.lit(1.0)
    )
    return model.transform(_with_features(cinemas)).select(
        *cinemas.columns, seats.alias("predicted_butacas")
    )


def predict_flag(model: PipelineModel, cinemas: DataFrame) -> DataFrame:
    """Add each cinema's ``probability`` of being an INCAA venue."""
    probability = F.round(vector_to_array(F.col("probability"))[1], _DIGITS)
    return model.transform(_with_features(cinemas)).select(
        *cinemas.columns, probability.alias("probability")
    )


def impute_seats(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    most_screens: int = MAX_SCREENS,
) -> DataFrame:
    """Predict seats for every cinema with screens, mainly to impute those counted as zero in provincial totals.

    A linear regression is fitted to log seats per screen, which limits the impact of data entry errors. It is
    saved as ``seat_model`` with its test mean absolute error and that of a sector-median baseline. The screen
    count is capped at ``most_screens`` when predicting seats per screen.
    """
    seats = F.col("butacas")
    cinemas = _model_inputs(
        read_cinemas(spark, data_dir).filter(F.col("pantallas") >= 1)
    )
    cinemas = cinemas.withColumn("butacas", F.when(seats.between(1, MAX_SEATS), seats))
    seats_per_screen = seats / F.col("pantallas")
    cinemas = materialize(
        cinemas.withColumns(
            {"role": role(seats, "impute"), "per_screen": seats_per_screen}
        )
    )
    train_df = filter_by_role(cinemas, "train")
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=1e-3)
    examples = train_df.withColumn("label", F.log("per_screen"))
    model = _fit(
        regression, examples, math.log(_TYPICAL_SEATS_PER_SCREEN), most_screens
    )
    predictions = predict_seats(model, cinemas)

    medians = median_by_key(
        _by_sector_and_overall(train_df),
        ["overall", "sector"],
        "per_screen",
        "baseline",
    )
    metrics = _with_baseline(filter_by_role(predictions, "test"), medians).agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.col("predicted_butacas") - seats)).alias("test_error"),
        F.avg(F.abs(F.col("baseline") * F.col("pantallas") - seats)).alias(
            "baseline_error"
        ),
    )
    save_model(Warehouse(spark, target), SEAT_MODEL, model, metrics)
    return predictions.select(
        "row_no", "role", "pantallas", "butacas", "predicted_butacas"
    )


def predict_incaa_flag(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    most_screens: int = MAX_SCREENS,
) -> DataFrame:
    """Predict each cinema's probability of being an INCAA venue, mainly to score those with a missing flag.

    The logistic regression is saved as ``incaa_model`` with its test mean squared error and that of a baseline
    using the sector's positive rate. The screen count feature is capped at ``most_screens``.
    """
    label = F.col("label")
    is_incaa_venue = F.col("espacio_incaa") == INCAA_YES
    cinemas = _model_inputs(read_cinemas(spark, data_dir)).withColumn(
        "label", is_incaa_venue.cast("int")
    )
    cinemas = materialize(cinemas.withColumn("role", role(label, "score")))
    train_df = filter_by_role(cinemas, "train")
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=5e-3, tol=1e-5
    )
    model = _fit(regression, train_df, 0.0, most_screens)
    predictions = predict_flag(model, cinemas)

    positive_rates = (
        _by_sector_and_overall(train_df)
        .groupBy("overall", "sector")
        .agg(F.avg(label).alias("baseline"))
    )
    metrics = _with_baseline(filter_by_role(predictions, "test"), positive_rates).agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("probability") - label) ** 2).alias("test_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_error"),
    )
    save_model(Warehouse(spark, target), FLAG_MODEL, model, metrics)
    return predictions.select("row_no", "role", "label", "probability")


def _model_inputs(cinemas: DataFrame) -> DataFrame:
    return cinemas.select(
        "row_no", "sector", "categoria", "pantallas", "butacas", "espacio_incaa"
    )


def _with_features(cinemas: DataFrame) -> DataFrame:
    sector = F.coalesce("sector", F.lit(""))
    screens = F.greatest("pantallas", F.lit(1))
    # Sector is the most important feature, so hash it twice: two sectors are unlikely to collide in both hashes.
    values = sector, sector, F.coalesce("categoria", F.lit("")), F.log(screens)
    return cinemas.withColumns(dict(zip(_FEATURES, values)))


def _fit(
    estimator: Estimator, train_df: DataFrame, fallback_label: float, most_screens: int
) -> PipelineModel:
    """Fit on deduplicated examples weighted by frequency, which greatly reduces the solver's input."""
    examples = materialize(
        _with_features(train_df)
        .groupBy(*_FEATURES, "label")
        .agg(F.count("*").alias("weight"))
    )
    if examples.isEmpty():
        examples = train_df.sparkSession.createDataFrame(
            [("", "", "", 0.0, fallback_label, 1)], examples.columns
        )
    screen_clipper = SQLTransformer(
        statement=f"SELECT *, least(log_screens, ln({most_screens:d})) AS size FROM __THIS__"
    )
    hasher = FeatureHasher(
        numFeatures=_HASH_SIZE,
        inputCols=[*_FEATURES[:-1], "size"],
        outputCol="features",
    )
    return Pipeline(stages=[screen_clipper, hasher, estimator]).fit(examples)


def _by_sector_and_overall(train_df: DataFrame) -> DataFrame:
    exploded = train_df.withColumn("overall", F.explode(F.lit([False, True])))
    return exploded.withColumn("sector", F.when(~F.col("overall"), F.col("sector")))


def _with_baseline(cinemas: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each cinema's sector ``baseline``, falling back to the overall one for sectors unseen in training."""
    baselines = materialize(baselines)
    overall_baseline = baselines.filter("overall").agg(F.max("baseline")).scalar()
    joined = lookup_join(
        cinemas,
        baselines.filter(~F.col("overall")),
        ["sector"],
        null_safe=True,
        stored=True,
    )
    return joined.withColumn("baseline", F.coalesce("baseline", overall_baseline))
