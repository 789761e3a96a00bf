"""Fund category classification from return statistics."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.analytics.returns import (
    daily_returns,
    filter_plausible_returns,
    with_index_return,
)
from daymark.functions.text import empty_to_null
from daymark.model import FUNDS
from daymark.operators.asof import priced
from daymark.runtime import run_concurrently

# Funds whose code ends in one of these digits are held out of training for evaluation.
HELD_OUT_DIGITS = ("0", "1")


def fund_examples(
    quotes: DataFrame, master: DataFrame, min_quotes: int = 20
) -> DataFrame:
    """Build the ``label``, ``is_held_out`` flag and price ``features`` for each listed fund with enough quotes.

    For robustness to bad values, returns caused by decimal shifts are excluded and medians are used alongside means.
    """
    is_fund = F.col("market") == FUNDS
    fund_return = F.col("day_return")
    index_return = F.col("index_return")
    covariance = F.covar_samp(fund_return, index_return)
    feature_exprs = {
        "mean_return": F.avg(fund_return),
        "median_return": F.median(fund_return),
        "volatility": F.stddev_samp(fund_return),
        "typical_move": F.median(F.abs(fund_return)),
        "falling_share": F.avg((fund_return < 0).cast("double")),
        "beta": F.try_divide(covariance, F.var_samp(index_return)),
        "correlation": F.try_divide(
            covariance, F.stddev_samp(fund_return) * F.stddev_samp(index_return)
        ),
    }
    features = (
        with_index_return(filter_plausible_returns(daily_returns(quotes)), how="left")
        .filter(is_fund)
        .groupBy("code")
        .agg(*(expr.alias(name) for name, expr in feature_exprs.items()))
    )
    eligible_funds = (
        priced(quotes)
        .filter(is_fund)
        .groupBy("code")
        .count()
        .filter(F.col("count") >= min_quotes)
    )
    funds = (
        master.filter(is_fund)
        .join(eligible_funds, "code", "left_semi")
        .join(features, "code", "left")
    )
    return funds.fillna(0.0, list(feature_exprs)).select(
        "code",
        empty_to_null(F.upper(F.trim("category"))).alias("label"),
        F.right("code", F.lit(1)).isin(*HELD_OUT_DIGITS).alias("is_held_out"),
        array_to_vector(F.array(*feature_exprs)).alias("features"),
    )


def training_examples(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("label").isNotNull() & ~F.col("is_held_out"))


def train_category_model(training: DataFrame, path: str) -> None:
    """Fit a random forest, which tolerates some label noise, and save it to a new directory."""
    indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(training)
    forest = RandomForestClassifier(
        labelCol="label_no", numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=1
    )
    model = forest.fit(indexer.transform(training))
    run_concurrently(
        training.sparkSession,
        lambda: indexer.save(f"{path}/labels"),
        lambda: model.save(f"{path}/forest"),
    )


def predict_categories(examples: DataFrame, path: str) -> DataFrame:
    """Add a ``predicted`` category column using the model saved at ``path``."""
    indexer, forest = run_concurrently(
        examples.sparkSession,
        lambda: StringIndexerModel.load(f"{path}/labels"),
        lambda: RandomForestClassificationModel.load(f"{path}/forest"),
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return label_converter.transform(forest.transform(examples)).select(
        *examples.columns, "predicted"
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out accuracy of the model and of always predicting the majority training label."""
    majority_label = (
        training_examples(predictions).agg(F.mode("label", deterministic=True)).scalar()
    )
    held_out = predictions.filter(F.col("is_held_out") & F.col("label").isNotNull())
    return held_out.withColumn("guess", majority_label).agg(
        F.count("*").alias("funds"),
        F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
        F.avg((F.col("guess") == F.col("label")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
