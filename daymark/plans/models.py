"""Jobs that train a model, save it with its evaluation metrics, and run inference with the saved model."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.analytics.returns import daily_returns, index_exposure
from daymark.learning import anomalies, fund_category, risk_classes, volume_forecast
from daymark.model import QUOTE_KEY
from daymark.storage.scratch import materialize
from daymark.storage.warehouse import Warehouse


def cluster_risk_profiles(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Store the risk class of each share and fund, along with the class centroids."""
    assignments = risk_classes.assign_risk_classes(
        index_exposure(daily_returns(quotes))
    )
    stored_assignments = warehouse.report("risk_classes").replace(assignments)
    warehouse.table("models/risk_centres").replace(
        risk_classes.class_centroids(stored_assignments)
    )
    return stored_assignments


def classify_funds(
    warehouse: Warehouse, quotes: DataFrame, master: DataFrame
) -> DataFrame:
    """Store each fund's predicted category and the held-out accuracy. Predictions are null without training labels."""
    examples = materialize(fund_category.fund_examples(quotes, master), "fund-examples")
    train_df = fund_category.training_examples(examples)
    if train_df.isEmpty():
        model_path = None
        predictions = examples.withColumn("predicted", F.lit(None).cast("string"))
    else:
        model_path = _new_model_path(warehouse, "fund_category")
        fund_category.train_category_model(train_df, model_path)
        predictions = fund_category.predict_categories(examples, model_path)
    stored_predictions = warehouse.report("fund_categories").replace(
        predictions.drop("features")
    )
    _record_model_metrics(
        warehouse,
        "fund_category",
        fund_category.held_out_accuracy(stored_predictions),
        model_path,
    )
    return stored_predictions


def forecast_volumes(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Store forecasts for the newest sessions and their error. With nothing to learn from, the level is used."""
    examples = materialize(volume_forecast.volume_examples(quotes), "volume-examples")
    train_df = examples.filter("not is_held_out")
    test_df = examples.filter("is_held_out")
    if train_df.isEmpty():
        model_path = None
        predictions = test_df.withColumn("predicted", F.col("level"))
    else:
        model_path = _new_model_path(warehouse, "volume")
        volume_forecast.train_volume_model(train_df, model_path)
        predictions = volume_forecast.predict_volumes(test_df, model_path)
    forecasts = predictions.select(*QUOTE_KEY, "log_volume", "baseline", "predicted")
    stored_forecasts = warehouse.report("volume_forecasts").replace(forecasts)
    _record_model_metrics(
        warehouse,
        "volume",
        volume_forecast.forecast_errors(stored_forecasts),
        model_path,
    )
    return stored_forecasts


def score_incoming_quotes(
    warehouse: Warehouse, history: DataFrame, batches: DataFrame
) -> DataFrame:
    """Fit profiles on ``history`` only, score ``batches`` for anomalies, and store both the profiles and the scores."""
    profiles = warehouse.table("models/quote_profiles").replace(
        anomalies.fit_profiles(history)
    )
    return warehouse.report("quote_scores").replace(
        anomalies.score_quotes(batches, history, profiles)
    )


def _new_model_path(warehouse: Warehouse, model_name: str) -> str:
    return warehouse.path(f"models/{model_name}/{uuid.uuid4().hex}")


def _record_model_metrics(
    warehouse: Warehouse, model_name: str, metrics: DataFrame, model_path: str | None
) -> None:
    """Store the metrics with their ``model_path``, which is used to locate the current model."""
    warehouse.report(f"{model_name}_quality").replace(
        metrics.withColumn("model_path", F.lit(model_path).cast("string"))
    )
