"""Shuffle large numbers of small integer records as a few compressed packets.

Spark's per-row overhead far exceeds the size of two or three integers. A packet holds all the records that one batch
sends to one bucket, stored as byte planes so that unused high bytes and runs of the same id compress well.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from cardwatch.llm.arrays import splitmix64, run_offsets
from cardwatch.operators.skew import get_shuffle_partitions

PACKET_SCHEMA = "bucket int, packet binary"
DIRECT_BUCKETS = 1 << 14


@dataclass(frozen=True)
class Route:
    """Routes records to `buckets` buckets with a one- or two-stage shuffle.

    With a very high bucket count, a batch has only a record or two per bucket. Buckets are then combined into groups
    of size `lanes`, the square root of the bucket count. A batch sends one packet per group through one of the group's
    lanes (intermediate buckets), and a second shuffle moves each lane's records to their final buckets. This keeps
    packets large and tasks small.
    """

    buckets: int
    lanes: int

    @classmethod
    def to(cls, num_buckets: int) -> "Route":
        return cls(
            num_buckets, 1 if num_buckets <= DIRECT_BUCKETS else math.isqrt(num_buckets)
        )

    def send(self, hashes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Build packets that route each record to bucket `hash % buckets`."""
        groups, bucket_offsets = np.divmod(hashes % self.buckets, self.lanes)
        if self.lanes == 1:
            return pack(groups, *columns)
        lane = int(splitmix64(hashes.sum(keepdims=True))[0]) % self.lanes
        return pack(groups * self.lanes + lane, bucket_offsets, *columns)

    def deliver(self, packets: DataFrame, width: int) -> GroupedData:
        """Group the packets from `send` by final bucket. `width` is the number of columns per record."""

        def repack_lane(key: tuple[pa.Scalar], lane_packets: pa.Table) -> pa.Table:
            bucket_offsets, *columns = unpack(lane_packets, width + 1)
            return pa.table(
                pack(
                    key[0].as_py() // self.lanes * self.lanes + bucket_offsets, *columns
                )
            )

        return group_by_bucket(
            packets
            if self.lanes == 1
            else group_by_bucket(packets).applyInArrow(repack_lane, PACKET_SCHEMA)
        )


def group_by_bucket(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `bucket` and any extra keys. Buckets are assigned to partitions round-robin, as hashing causes skew."""
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "bucket"
    ).groupBy("bucket", *keys)


def pack(bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Compress 64-bit integer columns into one packet row per non-empty bucket, preserving order."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket_ids[order])
    records = (
        np.column_stack([column[order] for column in columns])
        .astype("<i8", copy=False)
        .view(np.uint8)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        compressor.compress(records[start:stop].T.copy())
        for start, stop in pairwise(offsets.tolist())
    ]
    packet_buckets = pa.array(bucket_ids[order[offsets[:-1]]], pa.int32())
    return pa.record_batch(
        {"bucket": packet_buckets, "packet": pa.array(packets, pa.binary())}
    )


def unpack(packets: pa.Table, width: int) -> np.ndarray:
    """Decompress packets and return their records as `width` columns."""
    decompressor = zstandard.ZstdDecompressor()
    planes = [np.empty((8 * width, 0), np.uint8)]
    for packet in packets["packet"]:
        planes.append(
            np.frombuffer(
                decompressor.decompress(packet.as_buffer()), np.uint8
            ).reshape(8 * width, -1)
        )
    return (
        np.hstack(planes)
        .reshape(width, 8, -1)
        .transpose(0, 2, 1)
        .copy()
        .view("<i8")[:, :, 0]
    )
