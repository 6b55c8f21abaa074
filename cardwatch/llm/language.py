"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and each run of non-letter characters is collapsed to a single space.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from cardwatch.llm.arrays import (
    CsrMatrix,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    row_numbers,
    row_sums,
)
from cardwatch.llm.corpus import conform_to_schema

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
MIN_TYPICAL_PROBABILITY = 1e-7
MAX_LANGUAGES = 256
TEXT_BYTES = 1 << 19

# Knuth's multiplicative hashing constant: 2 ** 32 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. `log_likelihoods` has one row per language (1 MB each) and one column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model from the n-gram counts of each full `text`, labelled by `lang`.

    Rows with a null language or no letters are skipped, and duplicate rows are counted each time. Each task
    pre-aggregates its counts, so a dominant language does not cause skew. Raises ValueError if there are more than
    MAX_LANGUAGES languages.
    """
    train_df = conform_to_schema(documents, {"lang": "string", "text": "string"}).where(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    doc_counts = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for _, texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language)), TEXT_BYTES
                ):
                    for _, buckets in _hash_ngrams(texts):
                        totals[languages.index(language)] += np.bincount(
                            buckets, minlength=1 << BUCKET_BITS
                        )
        for lang_index, counts in totals.items():
            buckets = np.flatnonzero(counts)
            offsets = np.array([0, len(buckets)])
            cells = list_array(lang_index << BUCKET_BITS | buckets, offsets)
            yield pa.record_batch(
                {"cell": cells, "n": list_array(counts[buckets], offsets)}
            )

    partial_counts_df = train_df.mapInArrow(
        count_ngrams, "cell array<bigint>, n array<bigint>"
    )
    total_counts = (
        partial_counts_df.selectExpr("inline(arrays_zip(cell, n))")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << BUCKET_BITS), smoothing)
    counts.flat[total_counts["cell"].to_numpy()] += total_counts["n"].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(likelihoods).astype(np.float32)
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `lang_pred` and `lang_score` columns, predicted from the full `text`.

    The score is the predicted language's probability multiplied by the fraction of the text's n-grams that are
    typical of it (neither unseen nor very rare in training). Text in an unseen script therefore scores low, even
    though it is still assigned a language.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Rows are neither shuffled nor deduplicated.
    """
    labels = pa.array([UNDETERMINED, *model.languages])
    log_priors = model.log_priors
    thresholds = np.maximum(
        model.log_likelihoods.min(axis=1), np.log(MIN_TYPICAL_PROBABILITY)
    )
    likelihoods_broadcast = documents.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )

    def predict_chunk(texts: pa.LargeStringArray) -> pa.StructArray:
        rows, buckets = map(np.concatenate, zip(*_hash_ngrams(texts)))
        counts = CsrMatrix.count(rows, buckets, len(texts), BUCKET_BITS)
        # Each letter is counted once per n-gram length, so scale the log-likelihood to avoid overcounting.
        logits = [
            counts.dot(row) / MAX_NGRAM_LENGTH + prior
            for row, prior in zip(likelihoods_broadcast.value, log_priors)
        ]
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if logits:
            predictions = np.argmax(logits, axis=0)
            lang_indices = predictions[row_numbers(counts.offsets)]
            is_typical = (
                likelihoods_broadcast.value[lang_indices, counts.columns]
                > thresholds[lang_indices]
            )
            n_typical, n_ngrams = (
                row_sums(counts.values * mask, counts.offsets)
                for mask in (is_typical, 1)
            )
            label_indices = (predictions + 1) * (n_ngrams > 0)
            scores = (
                n_typical
                / np.maximum(n_ngrams, 1)
                / np.exp(logits - np.max(logits, axis=0)).sum(axis=0)
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang", "score"]
        )

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_chunk(chunk) for _, chunk in iter_chunks(texts, TEXT_BYTES)]
        )

    # Mark the UDF as non-deterministic so that filtering on its result does not make Spark evaluate it twice.
    predictions_df = documents.withColumn(
        "lang_pred", predict_language.asNondeterministic()("text")
    )
    return predictions_df.withColumns(
        {"lang_score": col("lang_pred.score"), "lang_pred": col("lang_pred.lang")}
    )


def _normalize_code_points(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points with single spaces between and around words, along with per-text offsets."""
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets(np.array([*map(len, padded)]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
    )[code_points]
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    return np.where(is_letter, code_points, np.uint32(ord(" ")))[
        keep_mask
    ], lengths_to_offsets(row_sums(keep_mask, offsets, np.int64))


def _hash_ngrams(texts: pa.LargeStringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all n-grams, one pair of arrays per n-gram length."""
    code_points, offsets = _normalize_code_points(texts)
    rows = row_numbers(offsets).astype(np.uint32)
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        n_ngrams = len(code_points[shift:])
        hashes = (hashes[:n_ngrams] + code_points[shift:]) * HASH_MULTIPLIER
        within_text = rows[:n_ngrams] == rows[shift:]
        yield rows[:n_ngrams][within_text], hashes[within_text] >> 32 - BUCKET_BITS
