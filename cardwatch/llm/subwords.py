"""SentencePiece encoding and decoding for subword regularisation, sampling several distinct segmentations per text.

Following the SentencePiece convention, a space is prepended to each text. No other normalisation is applied, and
literal occurrences of the whitespace marker character are encoded as bytes, so decoding is lossless.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from cardwatch.llm.arrays import (
    binary_array,
    iter_chunks,
    list_array,
    list_offsets,
    lengths_to_offsets,
    run_offsets,
    utf8_buffers,
)
from cardwatch.llm.corpus import TEXT_SCHEMA, conform_to_schema
from cardwatch.llm.gumbel_search import Walk, sample_paths
from cardwatch.llm.lattice import Lattice, PieceTrie, Vocabulary

SEGMENTATION_SCHEMA = (
    "doc_id bigint, sample int, ids array<int>, log_prob double, log_inclusion double"
)
DECODE_BATCH_SIZE = 1 << 19


def sample_segmentations(
    documents: DataFrame,
    model_file: str,
    samples: int = 2,
    alpha: float = 0.2,
    seed: int = 1,
    decode: bool = False,
) -> DataFrame:
    """Return `samples` distinct segmentations of each full text as (doc_id, sample, ids, log_prob, log_inclusion).

    A segmentation's probability is proportional to the product of its piece probabilities raised to `alpha`.
    Weighting each by exp(log_prob - log_inclusion) gives unbiased estimates of sums over all segmentations. Sampling
    depends only on `seed`, doc_id and the text, so task retries and duplicate rows produce identical samples. A null
    doc_id is a valid key.

    A text with fewer than `samples` segmentations returns all of them; null or empty text returns one empty
    segmentation. Other columns are ignored, and empty input produces empty output. Setting `decode` adds the same
    column as `with_decoded_text` in a single pass, which avoids serialising the ids to a second Python worker.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        tuple(Vocabulary.load(model_file))
    )

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*broadcast_vocabulary.value)
        trie = PieceTrie(vocabulary)
        piece_bytes = _build_piece_bytes(vocabulary)
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                data, offsets = utf8_buffers(texts)
                lattice = Lattice(data, offsets, vocabulary, trie, alpha)
                sampled = _sample_batch(lattice, offsets, batch[rows], samples)
                yield (
                    sampled.append_column(
                        "text", _join_pieces(piece_bytes, sampled["ids"])
                    )
                    if decode
                    else sampled
                )

    prefixed_text = "if(text <> '', ' ' || make_valid_utf8(text), '') AS text"
    keyed_df = conform_to_schema(documents, TEXT_SCHEMA).selectExpr(
        "doc_id", f"xxhash64({seed}L, doc_id) AS key", prefixed_text
    )
    if decode:
        return _decode_text_column(
            keyed_df.mapInArrow(segment, f"{SEGMENTATION_SCHEMA}, text binary")
        )
    return keyed_df.mapInArrow(segment, SEGMENTATION_SCHEMA)


def with_decoded_text(segmentations: DataFrame, model_file: str) -> DataFrame:
    """Add or replace `text` by decoding each row's `ids`.

    A null `ids` array decodes to null. Control pieces, null elements and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes become the replacement character.
    """
    broadcast_pieces = segmentations.sparkSession.sparkContext.broadcast(
        _build_piece_bytes(Vocabulary.load(model_file))
    )

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ranges = pairwise(
            run_offsets(list_offsets(id_lists)[:-1] // DECODE_BATCH_SIZE).tolist()
        )
        return pa.concat_arrays(
            [
                _join_pieces(broadcast_pieces.value, id_lists[start:stop])
                for start, stop in ranges
            ]
        )

    return _decode_text_column(
        segmentations.withColumn("text", decode(col("ids").cast("array<int>")))
    )


def _build_piece_bytes(vocabulary: Vocabulary) -> pa.LargeBinaryArray:
    """Build a lookup from piece id to bytes, with a trailing empty entry for invalid ids."""
    return pa.array([*vocabulary.surfaces, b""], pa.large_binary())


def _join_pieces(
    piece_bytes: pa.LargeBinaryArray, id_lists: pa.ListArray
) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    data, byte_offsets = utf8_buffers(
        piece_bytes.take(np.minimum(ids, len(piece_bytes) - 1))
    )
    return binary_array(data, byte_offsets[list_offsets(id_lists)]).cast(pa.binary())


def _decode_text_column(df: DataFrame) -> DataFrame:
    """Convert the concatenated piece bytes in `text` to a string and remove the leading space."""
    text_expr = "make_valid_utf8(CAST(if(startswith(text, X'20'), substring(text, 2), text) AS string))"
    return df.withColumn("text", expr(f"if(ids IS NULL, NULL, {text_expr})"))


def _sample_batch(
    lattice: Lattice, offsets: np.ndarray, batch: pa.RecordBatch, samples: int
) -> pa.RecordBatch:
    rngs = [
        np.random.default_rng(key)
        for key in batch["key"].to_numpy().view(np.uint64).tolist()
    ]
    sizes = np.diff(offsets).tolist()
    draws = np.hstack(
        [rng.random((samples, size), np.float32) for rng, size in zip(rngs, sizes)]
    )
    walks = [Walk(walk_draws, lattice.walk(walk_draws)) for walk_draws in draws]
    sampled = []
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        row_walks = [
            Walk(walk.draws[start:stop], walk.taken[start:stop]) for walk in walks
        ]
        sampled += [
            (row, sample_id, *path)
            for sample_id, path in enumerate(
                sample_paths(lattice, row_walks, rngs[row]), 1
            )
        ]
    row_ids, sample_ids, edges, log_probs, log_inclusions = zip(*sampled)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(np.array(row_ids)),
            "sample": pa.array(sample_ids, pa.int32()),
            "ids": list_array(
                lattice.piece.take(np.concatenate(edges)),
                lengths_to_offsets(np.array([*map(len, edges)])),
            ),
            "log_prob": pa.array(log_probs, pa.float64()),
            "log_inclusion": pa.array(log_inclusions, pa.float64()),
        }
    )
