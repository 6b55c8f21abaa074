"""Build training sequences by power-of-two decomposition.

A document of 2,600 tokens becomes sequences of 1024, 1024, 512, 32 and 8, and the trainer fills each batch with
sequences of the same length. This avoids both padding and cross-document attention.
See Pouransari et al., "Dataset Decomposition" (2024).
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit, make_valid_utf8
from tokenizers import Tokenizer

from cardwatch.llm.arrays import binary_array, iter_chunks, lengths_to_offsets
from cardwatch.llm.corpus import TEXT_SCHEMA, deduplicate_by_id
from cardwatch.llm.tokens import Encoder
from cardwatch.operators.ranges import sample_range_boundaries, with_range_number
from cardwatch.operators.skew import get_shuffle_partitions
from cardwatch.storage.scratch import stage_and_measure

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
POSITION = "struct(doc_id, start)"


def decompose(
    documents: DataFrame, tokenizer_file: str, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into pieces with power-of-two lengths, longest first.

    Returns (doc_id, start, length, doc_tokens, ids), where `ids` holds little-endian uint32 token ids. A null or
    empty text yields one piece containing only `eos_id`, and long texts are not truncated. Null and duplicate ids
    are handled by `deduplicate_by_id`, other columns are ignored, and an empty input gives an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast across tasks, so the cache of encoded words persists with it.
    encoder_state = documents.sparkSession.sparkContext.broadcast((tokenizer, []))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*encoder_state.value)
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                token_ids, offsets = encoder.encode(texts)
                doc_lengths = np.diff(offsets) + 1
                doc_indices, piece_lengths = _split_power_of_two_lengths(
                    doc_lengths, max_length
                )
                piece_offsets = lengths_to_offsets(piece_lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": piece_offsets[:-1]
                        - lengths_to_offsets(doc_lengths)[doc_indices],
                        "length": piece_lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": binary_array(
                            np.insert(token_ids, offsets[1:], eos_id), piece_offsets
                        ).cast(pa.binary()),
                    }
                )

    return (
        deduplicate_by_id(documents, TEXT_SCHEMA)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize_and_split, PIECE_SCHEMA)
    )


def bucket_by_length(pieces: DataFrame) -> DataFrame:
    """Convert each piece to a sequence by adding `bucket` (log2 of its length), `sequence_id` and `offset` (always 0).

    Sequences are numbered from 0 by length, doc_id and start, so each bucket is a contiguous id range and any slice
    of it is a valid batch. Each task numbers all lengths for a range of documents, which balances tokens across tasks.
    """
    bucketed = pieces.withColumns(
        {"bucket": expr("bit_count(length - 1)"), "offset": expr("0L")}
    )
    pieces, num_pieces = stage_and_measure(bucketed.drop("sequence_id"), "count(*)")
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    boundaries = sample_range_boundaries(
        pieces, POSITION, max(1.0, num_pieces / num_partitions), num_partitions
    )
    with_ranges = with_range_number(pieces, "_range", POSITION, boundaries)
    group_key = f"bucket * {len(boundaries) + 1} + _range"
    group_sizes = dict(with_ranges.groupBy(expr(group_key)).count().collect())
    group_offsets = accumulate(
        (group_sizes.get(index, 0) for index in range(max(group_sizes, default=0))),
        initial=0,
    )
    first_id = from_json(lit(json.dumps(list(group_offsets))), "array<bigint>")[
        expr(group_key)
    ]
    index_in_group = expr(
        "row_number() OVER (PARTITION BY _range, bucket ORDER BY doc_id, start) - 1"
    )
    partitioned = with_ranges.repartitionById(len(boundaries) + 1, "_range")
    return partitioned.select(
        (first_id + index_in_group).alias("sequence_id"), *pieces.columns
    )


def _split_power_of_two_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length: full-length pieces, then one per set bit of the remainder."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())
