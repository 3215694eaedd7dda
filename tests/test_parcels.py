"""Test that packing sketches to reduce shuffle size is lossless."""

import random

import pyarrow as pa
from followgraph.scaling.parcels import pack, unpack


def test_pack_unpack_round_trip():
    sketches = [
        bytes(8),
        random.Random(0).randbytes(40),
        b"\0\0\0\0\1\2\3\4" * 5,
        bytes(range(256)) * 8,
    ]
    messages = pa.record_batch(
        {"vertex": [2**63 - 1, -(2**63), 0, 7], "sketch": sketches}
    )
    for batch in (messages, messages[1:], messages[:1]):
        assert unpack(pack(batch)) == batch
