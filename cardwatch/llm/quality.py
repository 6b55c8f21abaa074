"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Pairwise interactions capture patterns that individual features miss, for example that a low ratio of distinct
words is normal in a long text but a sign of spam in a short one.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cardwatch.llm.arrays import (
    CsrMatrix,
    iter_chunks,
    flatten,
    list_array,
    lengths_to_offsets,
    row_numbers,
    row_sums,
    utf8_buffers,
    hash_words,
)
from cardwatch.llm.corpus import conform_to_schema
from cardwatch.llm.factorisation import FactorisationMachine
from cardwatch.storage.scratch import stage_and_measure

CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    string.punctuation,
    ".",
    ",",
    "\n",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 5
NUM_BINS = 16

# Feature layout: word buckets, then NUM_BINS features per statistic, then metadata buckets.
WORD_BITS = 16
METADATA_BUCKETS = 1 << 12
STATISTICS_OFFSET = 1 << WORD_BITS
METADATA_OFFSET = STATISTICS_OFFSET + NUM_STATISTICS * NUM_BINS
NUM_FEATURES = METADATA_OFFSET + METADATA_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. `metadata` holds SQL expressions over document columns, used as categorical features."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    seed: int = 1,
) -> QualityModel:
    """Train on at most `max_examples` documents labelled 0 or 1 in `labels` (doc_id, quality).

    Examples are sampled by a hash of their id, so the model does not depend on row order or partitioning. Other
    label values and labels without a matching document are ignored; conflicting labels resolve to the minimum.
    With no training examples, every text scores 0.5.
    """
    labels_df = conform_to_schema(labels, {"doc_id": "bigint", "quality": "int"}).where(
        "quality IN (0, 1)"
    )
    inputs_df = documents.select(
        col("doc_id").cast("bigint"),
        "text",
        _build_metadata_features(metadata).alias("metadata"),
    )
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(inputs_df, "doc_id", "left_semi")
    )
    labels_df, n_labels = stage_and_measure(labels_df, "greatest(count(*), 1)")
    sample_key = pmod(xxhash64("doc_id", lit(seed)), lit(n_labels))
    sampled_df = (
        labels_df.where(sample_key < max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    dedup_agg = F.max(struct("text", "metadata")).alias("row")
    examples_df = (
        inputs_df.join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(dedup_agg)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                offsets, columns, values = _build_features(
                    texts, batch["metadata"][rows]
                )
                arrays = [
                    list_array(columns.astype(np.int32), offsets),
                    list_array(values.astype(np.float32), offsets),
                ]
                names = ["doc_id", "label", "features", "amounts"]
                yield pa.record_batch(
                    [batch["doc_id"][rows], batch["label"][rows], *arrays], names
                )

    schema = "doc_id bigint, label int, features array<int>, amounts array<float>"
    sample = (
        examples_df.select("doc_id", "label", "row.*")
        .mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    (columns, offsets), (values, _) = flatten(sample["features"]), flatten(
        sample["amounts"]
    )
    features = CsrMatrix(offsets, columns, values)
    return QualityModel(
        FactorisationMachine.fit(
            features, sample["label"].to_numpy(), NUM_FEATURES, rank, seed
        ),
        metadata,
    )


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality_score`, the predicted probability of label 1 for each row's full `text`.

    Null text is scored as an empty string, and null metadata is a separate category. Rows are not shuffled or merged.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        tuple(model.machine)
    )

    @arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        classifier = FactorisationMachine(*broadcast_params.value)
        scores = [
            classifier.probabilities(_build_features(chunk, metadata[rows]))
            for rows, chunk in iter_chunks(texts)
        ]
        return pa.array(np.concatenate(scores))

    # Mark the UDF non-deterministic so that a filter on the result does not make Spark evaluate it twice.
    return documents.withColumn(
        "quality_score",
        score.asNondeterministic()("text", _build_metadata_features(model.metadata)),
    )


def _build_metadata_features(metadata: Sequence[str]) -> Column:
    """Hash each expression to a feature index, prepending a constant feature for the intercept."""
    hash_exprs = (
        f"xxhash64({index}, CAST({expr} AS string))"
        for index, expr in enumerate(["true", *metadata])
    )
    return array(
        *(
            F.expr(f"{METADATA_OFFSET} + pmod({expr}, {METADATA_BUCKETS})")
            for expr in hash_exprs
        )
    )


def _build_features(texts: pa.LargeStringArray, metadata: pa.ListArray) -> CsrMatrix:
    """Build one row per text: a unit-length bag of words, then one feature per binned statistic and metadata value."""
    hashes, word_offsets = hash_words(texts)
    row_ids = row_numbers(word_offsets)
    word_counts = CsrMatrix.count(
        row_ids, hashes >> 64 - WORD_BITS, len(texts), WORD_BITS
    )
    n_words = np.maximum(np.diff(word_offsets), 1)
    term_frequencies = word_counts.values / n_words[row_numbers(word_counts.offsets)]
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])

    data, byte_offsets = utf8_buffers(texts)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    byte_counts = CsrMatrix.count(row_numbers(byte_offsets), data, len(texts), 8)
    class_masks = (
        np.isin(np.arange(256), list(chars.encode())) for chars in CHARACTER_CLASSES
    )

    statistics = [
        *(np.sqrt(byte_counts.dot(class_mask) / n_bytes) for class_mask in class_masks),
        np.log2(n_words) / NUM_BINS,
        np.log2(n_bytes / n_words) / 6,
        np.diff(word_counts.offsets) / n_words,
        np.sqrt(row_sums(term_frequencies**2, word_counts.offsets)),
        np.bincount(row_ids[1:][is_adjacent_repeat], minlength=len(texts)) / n_words,
    ]
    bins = np.clip(np.column_stack(statistics) * NUM_BINS, 0, NUM_BINS - 1).astype(
        np.intp
    )
    metadata_columns = flatten(metadata)[0].reshape(len(texts), -1)
    categorical_columns = np.hstack(
        [
            STATISTICS_OFFSET + NUM_BINS * np.arange(NUM_STATISTICS) + bins,
            metadata_columns,
        ]
    )
    insert_positions = np.repeat(word_counts.offsets[1:], categorical_columns.shape[1])
    return CsrMatrix(
        lengths_to_offsets(np.diff(word_counts.offsets) + categorical_columns.shape[1]),
        np.insert(word_counts.columns, insert_positions, categorical_columns.ravel()),
        np.insert(np.sqrt(term_frequencies), insert_positions, NUM_STATISTICS**-0.5),
    )
