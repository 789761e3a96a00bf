"""Forecasting a stock's next trading volume from its volume history."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.model import BSE, INSTRUMENT_KEY, NSE, QUOTE_KEY
from daymark.operators.sessions import filter_trading_days, build_numbered_sessions

# Window sizes, in quotes, of the trailing means used as features.
_WINDOW_SIZES = (1, 2, 5, 20, 60)
_MIN_EARLIER_QUOTES = 5


def volume_examples(quotes: DataFrame, held_out_sessions: int = 20) -> DataFrame:
    """Return traded stock quotes with their ``log_volume`` and features computed from preceding quotes only.

    Features and target are relative to ``level``, the mean log volume of the last 20 quotes, so one model works for
    both thinly and heavily traded stocks. ``baseline`` is the naive forecast: the previous log volume.
    """
    traded = quotes.filter(F.col("market").isin(NSE, BSE) & (F.col("volume") > 0))
    date_window = Window.partitionBy(INSTRUMENT_KEY).orderBy("quote_date")
    log_volume = F.log("volume")
    preceding = date_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = filter_trading_days(
        traded, build_numbered_sessions(quotes)
    ).select(
        *QUOTE_KEY,
        (F.col("seq") <= held_out_sessions).alias("is_held_out"),
        log_volume.alias("log_volume"),
        F.lag(log_volume).over(date_window).alias("baseline"),
        F.sum(log_volume).over(preceding).alias("earlier_total"),
        F.count("*").over(preceding).alias("earlier_quotes"),
    )

    def trailing_mean(window_size: int) -> Column:
        total = F.col("earlier_total") - F.zeroifnull(
            F.lag("earlier_total", window_size).over(date_window)
        )
        return F.try_divide(total, F.least("earlier_quotes", F.lit(window_size)))

    level = trailing_mean(20)
    offsets = F.array(
        *(
            trailing_mean(window_size) - level
            for window_size in _WINDOW_SIZES
            if window_size != 20
        )
    )
    examples = running_totals.withColumns({"level": level, "offsets": offsets})
    return examples.filter(F.col("earlier_quotes") >= _MIN_EARLIER_QUOTES).drop(
        "earlier_total", "earlier_quotes"
    )


def train_volume_model(training: DataFrame, path: str) -> None:
    """Fit a lightly regularized linear model in one pass and save it to a new directory."""
    labeled = _with_features(training).withColumn(
        "label", F.col("log_volume") - F.col("level")
    )
    LinearRegression(solver="normal", regParam=1e-4).fit(labeled).save(path)


def predict_volumes(examples: DataFrame, path: str) -> DataFrame:
    """Add a ``predicted`` log volume column using the model saved at ``path``."""
    scored = LinearRegressionModel.load(path).transform(_with_features(examples))
    return scored.select(
        *examples.columns, (F.col("level") + F.col("prediction")).alias("predicted")
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of the forecast and the baseline."""
    errors = (
        F.avg((F.col(name) - F.col("log_volume")) ** 2).alias(f"{name}_error")
        for name in ("predicted", "baseline")
    )
    return predictions.agg(F.count("*").alias("quotes"), *errors)


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("offsets")))
