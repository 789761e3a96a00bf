"""Principal component analysis (PCA) of return series, to find factors common to many instruments."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.storage.scratch import materialize


def principal_factors(
    series: DataFrame, numbered_sessions: DataFrame, num_factors: int = 3
) -> DataFrame:
    """Return each factor's ``weight`` for every session in ``series``, along with its explained variance ratio.

    Instruments are the observations, so the covariance matrix is sessions by sessions regardless of the number
    of instruments. The result is empty if there are too few distinct series to span ``num_factors`` factors.
    """
    observations = materialize(series.select("series"), "return-series")
    factors = []
    if observations.distinct().limit(num_factors + 1).count() > num_factors:
        vectors = observations.select(
            array_to_vector(F.col("series")).alias("features")
        )
        model = PCA(k=num_factors, inputCol="features").fit(vectors)
        for weights, variance_share in zip(
            model.pc.toArray().T, model.explainedVariance
        ):
            factors.append(
                F.struct(F.lit(weights.copy()), F.lit(float(variance_share)))
            )
    factor_array = F.array(*factors).cast(
        "array<struct<weights array<double>, variance_share double>>"
    )
    exploded = numbered_sessions.select(
        "*", F.posexplode(factor_array).alias("index", "factor")
    )
    return exploded.filter(F.col("seq") <= F.size("factor.weights")).select(
        (F.col("index") + 1).alias("factor_no"),
        F.col("quote_date").alias("session_date"),
        F.element_at("factor.weights", F.col("seq").cast("int")).alias("weight"),
        "factor.variance_share",
    )
