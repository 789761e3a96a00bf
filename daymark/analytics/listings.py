"""Reports on securities that have more than one listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.numbers import percent_change
from daymark.model import BSE, INSTRUMENT_KEY, NSE
from daymark.operators.asof import priced
from daymark.operators.components import connected_components
from daymark.operators.master import filter_known_isins
from daymark.operators.skew import salted_join
from daymark.storage.scratch import materialize


def cross_exchange_spread(quotes: DataFrame, master: DataFrame) -> DataFrame:
    """Return each security's NSE and BSE closes and their spread, for dates with a price on both exchanges."""
    exchanges = (NSE, BSE)
    market = F.col("market")
    listings = filter_known_isins(master.filter(market.isin(*exchanges))).groupBy(
        "market", "isin"
    )
    closes = priced(quotes).join(
        listings.agg(F.min("code").alias("code")), INSTRUMENT_KEY
    )
    nse, bse = (
        closes.filter(market == exchange).select(
            "isin",
            "quote_date",
            *(
                F.col(column).alias(f"{exchange}_{column}")
                for column in ("code", "nav", "volume")
            ),
        )
        for exchange in exchanges
    )
    bse_has_higher_volume = F.zeroifnull("bse_volume") > F.zeroifnull("nse_volume")
    return nse.join(bse, ["isin", "quote_date"]).select(
        "isin",
        "quote_date",
        "nse_code",
        "bse_code",
        "nse_nav",
        "bse_nav",
        percent_change(F.col("nse_nav"), F.col("bse_nav")).alias("spread_pct"),
        F.when(bse_has_higher_volume, BSE).otherwise(NSE).alias("busier_market"),
    )


def group_listings_by_isin(master: DataFrame, trades: DataFrame) -> DataFrame:
    """Group listings into connected components by shared ISIN, labelling each with its smallest listing key."""
    columns = [*INSTRUMENT_KEY, "isin"]
    edges = (
        master.select(columns)
        .union(trades.select(columns))
        .dropna(subset=INSTRUMENT_KEY)
        .distinct()
    )
    edges = materialize(
        edges.select(F.struct(*INSTRUMENT_KEY).alias("node"), "isin"), "sightings"
    )
    components = connected_components(
        filter_known_isins(edges).withColumnRenamed("isin", "link")
    )

    listings = edges.select("node").distinct().join(components, "node", "left")
    labelled = materialize(
        listings.withColumn("component", F.coalesce("component", "node")), "components"
    )
    groups = labelled.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("group_size")
    )
    return salted_join(labelled, groups, ["component"], "inner").select(
        "node.*",
        F.col("first.market").alias("group_market"),
        F.col("first.code").alias("group_code"),
        "group_size",
    )
