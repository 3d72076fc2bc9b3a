"""Predict which spaces have drifted from the totals table alone, to prioritize recalculation.

Drift accumulates with time and traffic, and some stored values are implausible, such as a nonzero
size with no images. The features have low cardinality, so Spark aggregates any number of spaces
into a few thousand weighted examples, on which the logistic regression is fitted.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions.times import days_between
from trueup.jobs.runner import Job, Run
from trueup.models.holdout import is_holdout
from trueup.operators.totals import sum_columns
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.drift import is_drifted, row_drift
from trueup.plans.measures import MAIN_MEASURES, space_rows
from trueup.sources.schemas import CUSTOMER_STORAGE, IMAGE_STORAGE, SPACE_KEY
from trueup.sources.store import Transaction

REGULARISATION = 1e-3


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(0)) + 1.0))


def _features() -> dict[str, Column]:
    age = F.col("age_days")
    image_count = F.col("image_count")
    size = F.col("image_size")
    has_bytes = (size != 0) | (F.col("thumbnail_size") != 0)
    return {
        "age_doublings": _log2_bucket(age),
        "never_calculated": age.isNull(),
        "image_doublings": _log2_bucket(image_count),
        "is_empty": image_count == 0,
        "is_implausible": (image_count < 0)
        | (size < 0)
        | ((F.zeroifnull(image_count) == 0) & has_bytes),
    }


def build_space_features(customer_storage: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate to one row per stored space, summing duplicate rows, and add ``features``."""
    features = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in _features().values())
    )
    return (
        space_rows(customer_storage)
        .groupBy(*SPACE_KEY)
        .agg(
            *sum_columns([*MAIN_MEASURES, "thumbnail_size"]),
            days_between(F.max("last_calculated"), F.lit(run_time)).alias("age_days"),
        )
        .select(*SPACE_KEY, *MAIN_MEASURES, features.alias("features"))
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model and return one row with its ``intercept`` and per-feature ``weights``."""
    spark = training_df.sparkSession
    feature_names = list(_features())
    counts_df = training_df.groupBy(
        "features", F.col("drifted").cast("int").alias("label")
    ).count()
    # A pseudocount of 0.5 per class keeps the fit finite on single-class or empty data.
    prior_df = spark.range(2, numPartitions=1).select(
        F.lit([0.0] * len(feature_names)), "id", F.lit(0.5)
    )
    # The aggregate is small, so sort it in one partition for deterministic floating-point sums.
    examples_df = (
        counts_df.union(prior_df)
        .repartition(1)
        .sortWithinPartitions(*counts_df.columns)
        .withColumn("features", array_to_vector(F.col("features")))
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4
    ).fit(examples_df)
    return spark.range(1, numPartitions=1).select(
        F.lit(feature_names).alias("feature_names"),
        F.lit(model.coefficients.toArray().tolist()).alias("weights"),
        F.lit(model.intercept).alias("intercept"),
    )


def predict_risk(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of drift, to each space in ``features_df``."""
    model = model_df.first()
    if model.feature_names != list(_features()):
        raise ValueError(
            f"the model was fitted on other features: {model.feature_names}"
        )
    terms = (F.col("features")[i] * weight for i, weight in enumerate(model.weights))
    return features_df.withColumn("risk", 1 / (1 + F.exp(-sum(terms, model.intercept))))


def evaluate_model(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics on the holdout set.

    There is one risk score per distinct feature vector, so the unpartitioned window stays small.
    """
    drifted = F.col("drifted")
    intact = F.col("intact")
    counts_df = (
        scored_df.filter("held_out")
        .groupBy("risk")
        .agg(F.count_if(drifted).alias("drifted"), F.count_if(~drifted).alias("intact"))
        .withColumn(
            "intact_below", F.sum(intact).over(Window.orderBy("risk")) - intact / 2
        )
    )
    num_spaces = F.sum(drifted + intact)
    num_pairs = F.sum(drifted).cast("double") * F.sum(intact)
    return counts_df.agg(
        F.zeroifnull(num_spaces).alias("held_out_spaces"),
        F.try_divide(F.sum(drifted * F.col("intact_below")), num_pairs).alias(
            "roc_area"
        ),
        (F.sum(F.col("risk") * (drifted + intact)) / num_spaces).alias("mean_risk"),
        (F.sum(drifted) / num_spaces).alias("drifted_share"),
    )


def _train_and_score(
    draft: Transaction, options: Options, stored: DataFrame, assets: DataFrame
) -> None:
    labelled_df = draft.scratch.keep(
        row_drift(build_space_features(stored, options.run_time), assets).select(
            *SPACE_KEY,
            is_holdout().alias("held_out"),
            is_drifted().alias("drifted"),
            "features",
        )
    )
    model_df = fit(labelled_df.filter(~F.col("held_out")))
    scored_df = predict_risk(labelled_df, model_df).drop("features")
    draft.write(model=model_df, risks=scored_df, quality=evaluate_model(scored_df))


TRAINING_JOB = Job(
    "drift_risk_model", (CUSTOMER_STORAGE, IMAGE_STORAGE), _train_and_score
)


def drift_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train the model and return every stored space with its true label and predicted risk.

    Also commits the model and its holdout metrics.
    """
    return (
        Run(spark, input_dir, output_dir, options).execute(TRAINING_JOB).read("risks")
    )


def drift_risks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score every stored space with the model saved in ``output_dir``. Reads no fact tables."""
    run = Run(spark, input_dir, output_dir, options)
    features_df = build_space_features(run.read(CUSTOMER_STORAGE), run.options.run_time)
    return predict_risk(
        features_df, run.store(TRAINING_JOB).latest().read("model")
    ).select(*SPACE_KEY, "risk")
