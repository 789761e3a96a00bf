import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from daymark.llm.relays import REQUEST_SCHEMA, DigestLookup, DigestCounts, verdicts

SHARED_DIGEST = 2**63 + 12345


def make_tally(partition_id: int, num_digests: int) -> DigestCounts:
    """Build counts for random partition-specific digests plus one digest shared by all partitions."""
    local_digests = np.random.default_rng(partition_id).integers(
        2**64, size=num_digests, dtype=np.uint64
    )
    high = np.sort(np.append(local_digests, np.uint64(SHARED_DIGEST)))
    return DigestCounts(high, high, np.ones(len(high), np.uint8))


@pytest.mark.parametrize("shards", [4096, 125_000, 12_500_000])
def test_request_rows_and_bytes_are_bounded_regardless_of_shard_count(shards):
    lookup = DigestLookup(shards, 4096, judge=None, bits=32 + (shards - 1).bit_length())
    requests = lookup.questions(77, make_tally(77, 700_000))
    assert len(requests) <= 4096
    assert requests.nbytes < 7.5 * 700_000


def test_hot_digest_reaches_its_shard_with_bounded_fan_in(spark):
    def is_duplicate_with_bounded_fan_in(counts: DigestCounts) -> np.ndarray:
        totals, group_indices = counts.summed()
        return (totals.counts[group_indices] > 1) & (
            np.bincount(group_indices)[group_indices] <= 4
        )

    lookup = DigestLookup(50, 4, is_duplicate_with_bounded_fan_in)
    partition_counts = [make_tally(i, 30) for i in range(100)]
    requests = pa.concat_tables(
        lookup.questions(i, counts) for i, counts in enumerate(partition_counts)
    )
    responses = lookup.answers(
        spark.createDataFrame(requests, REQUEST_SCHEMA)
    ).toArrow()
    for partition_id, counts in enumerate(partition_counts):
        assert counts.high[
            verdicts(responses.filter(pc.field("sender") == partition_id))
        ].tolist() == [SHARED_DIGEST]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        DigestLookup(8, 1, judge=None).questions(0, make_tally(0, 1))
