import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark.llm.arrays import lengths_to_offsets
from daymark.llm.parcels import (
    packed_gaps,
    packed_varints,
    pack_by_bucket,
    unpacked_gaps,
    unpacked_varints,
)

NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [0, 127, 128, 2**14, -1, -(2**63), 2**63 - 1]
)


@pytest.mark.parametrize(
    ("pack", "unpack"),
    [(packed_varints, unpacked_varints), (packed_gaps, unpacked_gaps)],
)
@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS, max_size=6), max_size=6))
def test_encoding_round_trips_regardless_of_segment_order(pack, unpack, segments):
    values = np.array(sum(segments, []), np.int64)
    lengths = np.array(list(map(len, segments)), np.int64)
    payloads = pack(values, lengths_to_offsets(lengths)).to_pylist()[::-1]
    assert unpack(
        pa.chunked_array([payloads[:2], payloads[2:]], pa.binary())
    ).tolist() == sum(segments[::-1], [])


@pytest.mark.parametrize("buckets", [8, 4000])
def test_delta_encoding_uses_about_one_byte_per_sorted_id(buckets):
    ids = np.repeat(10**12 + np.arange(1000), 300)
    packed = pack_by_bucket(
        np.random.default_rng(0).integers(buckets, size=len(ids)),
        ids=(packed_gaps, ids),
    )
    assert sum(map(len, packed["ids"].to_pylist())) < 1.1 * len(ids)
