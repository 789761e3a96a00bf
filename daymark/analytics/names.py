"""Fuzzy matching of NSE and BSE listings by name.

Candidate pairs come from MinHash LSH banding over distinct names, so neither common words nor many listings
sharing a name cause an all-pairs comparison. Every candidate is then verified with exact Jaccard similarity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.text import ascii_upper
from daymark.model import BSE, NSE, PLACEHOLDER_ISINS
from daymark.operators.skew import two_sided_salted_join
from daymark.storage.scratch import materialize

# Words that don't help identify a company.
STOP_WORDS = ("LTD", "LIMITED", "AND")

_NGRAM_SIZE = 3
_SEED = 1


def normalize_name(name: Column) -> Column:
    """Uppercase a name and remove punctuation and stop words."""
    words = F.split(ascii_upper(name), "[^A-Z0-9]+")
    return F.array_join(F.filter(words, lambda word: ~word.isin("", *STOP_WORDS)), " ")


def trigrams(name: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(name, F.lit(f"(?=(.{{{_NGRAM_SIZE}}}))"), 1)
    )


def match_listings_by_name(
    master: DataFrame, threshold: float = 0.7, miss_rate: float = 0.001
) -> DataFrame:
    """Return NSE/BSE listing pairs whose name trigrams have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the false negative rate for pairs at the threshold. More similar pairs are missed far less often.
    """
    listings = master.filter(F.col("market").isin(NSE, BSE)).select(
        "market", "code", "isin", normalize_name(F.col("inst_name")).alias("name")
    )
    names = (
        listings.filter(F.length("name") >= _NGRAM_SIZE)
        .select("market", "name")
        .distinct()
    )
    num_listings = listings.count()
    rows_per_band, bands = _choose_lsh_params(num_listings, threshold, miss_rate)
    hashes = F.transform(trigrams(F.col("name")), lambda ngram: F.xxhash64(ngram))
    signature = {
        "id": F.xxhash64("name"),
        "size": F.size(hashes),
        "buckets": _band_keys(hashes, rows_per_band, bands),
    }
    candidates = _find_candidate_pairs(
        materialize(names.withColumns(signature), "name-bands"),
        threshold,
        num_listings * bands,
    )
    left = trigrams(F.col("nse_name"))
    right = trigrams(F.col("bse_name"))
    similarity = F.size(F.array_intersect(left, right)) / F.size(
        F.array_union(left, right)
    )
    matches = candidates.withColumn("similarity", similarity).filter(
        F.col("similarity") >= threshold
    )

    pairs = materialize(matches, "name-pairs")
    for market in (NSE, BSE):
        pairs = two_sided_salted_join(
            _select_market(listings, market), pairs, [f"{market}_name"]
        )
    same_isin = (F.col("nse_isin") == F.col("bse_isin")) & ~F.col("nse_isin").isin(
        *PLACEHOLDER_ISINS
    )
    return pairs.select(
        "nse_code", "bse_code", "similarity", same_isin.alias("same_isin")
    )


def _find_candidate_pairs(
    signatures: DataFrame, threshold: float, max_rows: int
) -> DataFrame:
    """Return the ``nse_name``/``bse_name`` pairs that share an LSH bucket and pass the Jaccard size filter.

    Only a name's hash and set size are shuffled for each band. On a hash collision, both names become candidates.
    """
    nse, bse = (
        _select_market(signatures, market).select(
            f"{market}_id",
            f"{market}_size",
            F.explode(f"{market}_buckets").alias("bucket"),
        )
        for market in (NSE, BSE)
    )
    size_filter = (
        F.least("nse_size", "bse_size") / F.greatest("nse_size", "bse_size")
        >= threshold
    )
    ids = (
        two_sided_salted_join(nse, bse, ["bucket"], max_rows)
        .filter(size_filter)
        .select("nse_id", "bse_id")
        .distinct()
    )
    for market in (NSE, BSE):
        ids = ids.join(
            _select_market(signatures.select("market", "id", "name"), market),
            f"{market}_id",
        )
    return ids.select("nse_name", "bse_name")


def _select_market(df: DataFrame, market: str) -> DataFrame:
    """Filter to one market and prefix the column names with it."""
    market_df = df.filter(F.col("market") == market).drop("market")
    return market_df.toDF(*(f"{market}_{column}" for column in market_df.columns))


def _choose_lsh_params(
    num_names: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    Unrelated names share up to a quarter of their trigrams. Band width grows with the number of names to keep
    false positives at about one per name and band, and bands are added to maintain recall.
    """
    rows_per_band = max(3, math.ceil(math.log(max(num_names, 1), 4)))
    collision_prob = threshold**rows_per_band
    return rows_per_band, (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def _band_keys(ngram_hashes: Column, rows_per_band: int, bands: int) -> Column:
    """Compute one LSH bucket key per band. Two sets share a key if all their MinHash values in that band match."""
    multipliers = (
        np.random.default_rng(_SEED).integers(
            2**64, size=bands * rows_per_band, dtype=np.uint64
        )
        | 1
    )

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes = batch.flatten().to_numpy().view(np.uint64)
            offsets = batch.offsets.to_numpy()
            keys = np.zeros((len(batch), bands), np.uint64)
            for hash_index, multiplier in enumerate(multipliers):
                min_hashes = np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1] - offsets[0]
                )
                keys[:, hash_index // rows_per_band] += min_hashes * multiplier
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * bands, keys.view(np.int64).ravel()
            )

    return compute_band_keys(ngram_hashes)
