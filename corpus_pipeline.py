"""From raw documents to training sequences: filter, deduplicate, redact and pack.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work-folder FOLDER]

Every stage takes (spark, docs_df, sf_dir) and processes the full output of the previous stage. All but the last
return exactly the `documents` schema: extra columns are dropped regardless of name. Empty input produces empty
output, and long texts are never truncated.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cardwatch.llm.corpus import (
    DOCUMENT_SCHEMA,
    deduplicate_by_id,
    conform_to_schema,
    read_corpus,
)
from cardwatch.llm.jaccard import near_duplicates
from cardwatch.llm.packing import bucket_by_length
from cardwatch.llm.pii import find_personal_data, redact
from cardwatch.llm.queries import (
    QUALITY_THRESHOLD,
    build_checksummed_pieces,
    identify_languages,
    score_quality,
)
from cardwatch.operators.skew import skew_join
from cardwatch.session import build_session
from cardwatch.storage.scratch import own_scratch, scratch_path, stage
from cardwatch.storage.table import Table

# Low enough to keep a text that is an even mix of two or three known languages.
LANGUAGE_THRESHOLD = 0.3


def keep_good_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows scoring at least QUALITY_THRESHOLD, or all rows if there are no labels. Null text scores as empty."""
    scored_df = score_quality(
        conform_to_schema(docs_df, DOCUMENT_SCHEMA),
        read_corpus(spark, sf_dir, "labels"),
    )
    return scored_df.where(col("quality_score") >= QUALITY_THRESHOLD).select(
        *DOCUMENT_SCHEMA
    )


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows scoring at least LANGUAGE_THRESHOLD for a language seen in training.

    Texts that are null, contain no letters or use another script are dropped. If no training row has a language
    label, all rows are dropped.
    """
    scored_df = identify_languages(conform_to_schema(docs_df, DOCUMENT_SCHEMA))
    return scored_df.where(col("lang_score") >= LANGUAGE_THRESHOLD).select(
        *DOCUMENT_SCHEMA
    )


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest doc_id. Drop null IDs and retain texts with no words."""
    docs_df = deduplicate_by_id(docs_df, DOCUMENT_SCHEMA)
    duplicate_ids_df = stage(
        near_duplicates(docs_df).where("component_id <> doc_id").select("doc_id")
    )
    return skew_join(
        docs_df, duplicate_ids_df, ["doc_id"], "left_anti", salt_by=["text"]
    )


def redact_personal_data(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by doc_id, replace PII with its type and recompute `n_chars`. Null text stays null."""
    docs_df = deduplicate_by_id(docs_df, DOCUMENT_SCHEMA)
    return redact(docs_df, find_personal_data(docs_df)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its token `ids`. Pack each doc_id once, treating null text as empty."""
    return bucket_by_length(build_checksummed_pieces(docs_df))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory for the next stage."""
    return resume(spark, sf_dir, scratch_path(spark, "pipeline"))["packing"]


def resume(spark: SparkSession, sf_dir: str, work_folder: str) -> dict[str, DataFrame]:
    """Return each stage's output by name, running only the stages not yet checkpointed in `work_folder`.

    Outputs are committed atomically, so an interrupted run loses at most one stage. Scratch files are deleted as
    soon as their stage ends. Raises ValueError if `work_folder` was populated from a different data folder.
    """
    docs_df = read_corpus(spark, sf_dir, "documents")
    results = {}
    for stage_name, transform in STAGES:
        path = f"{work_folder}/{stage_name}"
        metadata = Table(spark, path, {}).notes()
        if not metadata:
            with own_scratch(spark):
                result_df = transform(spark, docs_df, sf_dir)
                metadata = {"source": sf_dir, "columns": dict(result_df.dtypes)}
                Table(spark, path, metadata["columns"]).overwrite(result_df, metadata)
        if metadata["source"] != sf_dir:
            raise ValueError(
                f"{path} was computed from {metadata['source']}, not from {sf_dir}"
            )
        docs_df = results[stage_name] = Table(spark, path, metadata["columns"]).read()
    return results


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="a new folder for the sequences")
    parser.add_argument(
        "--work-folder",
        help="keeps each stage's result, so that a stopped run can be resumed",
    )
    args, spark = parser.parse_args(), build_session()
    results = resume(
        spark, args.data_folder, args.work_folder or scratch_path(spark, "pipeline")
    )
    results["packing"].write.parquet(args.output_folder)
    for stage_name, result_df in results.items():
        print(f"{stage_name}: {result_df.count():,} rows")


if __name__ == "__main__":
    main()
