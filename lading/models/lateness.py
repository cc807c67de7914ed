"""Predict delivery outcomes from the information available when an order is placed.

Both models are L2-regularised linear models on the categorical features known at order time. The
penalty is tuned on the most recent 25% of the training orders, so nothing is tuned on the orders
being scored. Orders with identical features and label are aggregated into weighted rows before
fitting.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.concurrency import run_concurrently
from lading.functions.dates import day_of
from lading.functions.delivery import is_cancelled
from lading.functions.text import normalise_text
from lading.workspace import checkpoint

# Feature hashing bounds the model size regardless of how many misspelt categories there are.
_FEATURE_SLOTS = 2**14

# Penalties are relative to the summed loss, not the mean, so they shrink the coefficients of rare
# categories and have less effect as a category's sample size grows.
_PENALTIES = (2.0, 10.0, 50.0)


def predict_late_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``late_probability`` for orders on or after ``cutoff``, training on earlier ones."""
    label_col = "late_delivery_risk"
    probability = vector_to_array(F.col("probability"))[1]
    labelled = orders.filter(F.col(label_col).isin(0, 1))
    scored = _fit_and_score(
        labelled, label_col, cutoff, LogisticRegression, probability, 0.5
    )
    return scored.select(
        "order_id", label_col, F.col("score").alias("late_probability")
    )


def predict_shipping_days(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_days`` for orders on or after ``cutoff``, training on earlier ones."""
    label_col = "days_real"
    labelled = orders.filter(F.isnotnull(label_col))
    scored = _fit_and_score(
        labelled, label_col, cutoff, LinearRegression, F.col("prediction"), 0.0
    )
    return scored.select(
        "order_id", label_col, F.greatest("score", F.lit(0.0)).alias("predicted_days")
    )


def _fit_and_score(
    orders: DataFrame,
    label_col: str,
    cutoff: date,
    estimator: Callable[..., LinearRegression | LogisticRegression],
    score: Column,
    default_score: float,
) -> DataFrame:
    """Fit on orders before ``cutoff`` and score the rest, excluding cancelled and undated ones."""
    day = day_of("order_date")
    features = {
        "mode": F.col("shipping_mode"),
        "promise": F.col("days_scheduled").cast("string"),
        "market": F.col("market"),
        "region": normalise_text("order_region"),
        "country": normalise_text("order_country"),
        "payment": F.col("payment_type"),
        "segment": F.col("customer_segment"),
        "month": F.monthname(day),
        "weekday": F.dayname(day),
    }
    with_features = orders.filter(~is_cancelled()).withColumns({**features, "day": day})
    examples = checkpoint(with_features.select("order_id", label_col, "day", *features))
    history_df = examples.filter(F.col("day") < cutoff)
    test_df = examples.filter(F.col("day") >= cutoff)

    day_p75 = F.percentile(F.unix_date("day"), 0.75)
    min_label, max_label, split_day = history_df.agg(
        F.min(label_col), F.max(label_col), day_p75
    ).first()
    if min_label == max_label:
        constant = default_score if min_label is None else float(min_label)
        return test_df.withColumn("score", F.lit(constant))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_FEATURE_SLOTS
    )
    is_recent = (F.unix_date("day") > split_day).alias("is_recent")
    weighted_df = checkpoint(
        hasher.transform(history_df.groupBy(*features, label_col, is_recent).count())
    )

    def fit_predict(
        train_df: DataFrame, penalty: float, scoring_df: DataFrame
    ) -> DataFrame:
        reg_param = penalty / train_df.agg(F.sum("count")).first()[0]
        options = {"weightCol": "count", "standardization": False, "tol": 1e-4}
        model = estimator(labelCol=label_col, regParam=reg_param, **options).fit(
            train_df
        )
        return model.transform(scoring_df).withColumn("score", score)

    def compute_validation_error(penalty: float) -> float:
        predictions = fit_predict(
            weighted_df.filter("NOT is_recent"),
            penalty,
            weighted_df.filter("is_recent"),
        )
        squared_error = F.col("count") * (F.col("score") - F.col(label_col)) ** 2
        return predictions.agg(F.zeroifnull(F.sum(squared_error))).first()[0]

    errors = run_concurrently(
        orders.sparkSession,
        *[partial(compute_validation_error, penalty) for penalty in _PENALTIES]
    )
    _, best_penalty = min(zip(errors, _PENALTIES))
    return fit_predict(weighted_df, best_penalty, hasher.transform(test_df))
