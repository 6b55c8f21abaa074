"""Queries that apply the operators with production settings to the corpus tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    regexp_extract,
    sha1,
    sha2,
    size,
)

from cardwatch.llm.archive import PAGE_URN, Archive
from cardwatch.llm.corpus import IS_HELD_OUT, read_corpus
from cardwatch.llm.jaccard import near_duplicates
from cardwatch.llm.language import train_language_model, with_language
from cardwatch.llm.mentions import FORMATS
from cardwatch.llm.neighbours import find_nearest_neighbours
from cardwatch.llm.packing import bucket_by_length, decompose
from cardwatch.llm.pii import find_personal_data
from cardwatch.llm.quality import train_quality_model, with_quality
from cardwatch.llm.subwords import sample_segmentations
from cardwatch.llm.tokens import tokenizer_path
from cardwatch.llm.warc import hex_to_base32, extract_header_field, extract_warc_header
from cardwatch.storage.scratch import scratch_path

QUALITY_THRESHOLD = 0.3
QUALITY_METADATA = ["floor(log2(n_chars))"]
QUERY_SAMPLE_INTERVAL = 20
PACKING_TOKENIZER = "byte_bpe_50k.json"
SUBWORD_MODEL = "piece_bpe_32k.model"


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `quality_score` using a model trained on the labels that are not held out."""
    return with_quality(
        documents,
        train_quality_model(
            documents, labels.where(f"NOT {IS_HELD_OUT}"), QUALITY_METADATA
        ),
    )


def identify_languages(documents: DataFrame) -> DataFrame:
    """Add `lang_pred` and `lang_score` using a model trained on the documents that are not held out."""
    return with_language(
        documents, train_language_model(documents.where(f"NOT {IS_HELD_OUT}"))
    )


def build_checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces with power-of-two lengths and add the CRC-32 of each piece's `ids`."""
    return decompose(documents, tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it matches."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every 20th embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"), embeddings
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored_df = score_quality(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )
    prediction_expr = f"int(quality_score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "quality_score AS score",
        prediction_expr,
    )


def get_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the records back and return their metadata."""

    def extract_page_id(field_name: str) -> Column:
        return regexp_extract(
            extract_header_field(col("header"), field_name), f"<{PAGE_URN}(.*)>", 1
        ).cast("bigint")

    archive = Archive(spark, scratch_path(spark, "archive"))
    archive.store_pages(read_corpus(spark, data_dir, "pages"), crawl="pages")
    records_df = archive.records().withColumns(
        {"header": extract_warc_header(col("record")), "sha1": sha1("payload")}
    )
    return records_df.select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        hex_to_base32(col("sha1")).alias("payload_digest"),
        extract_header_field(col("header"), "WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        length("record").cast("bigint").alias("record_bytes"),
    )


def get_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences with power-of-two lengths, replacing token ids with checksums."""
    sequences = bucket_by_length(
        build_checksummed_pieces(read_corpus(spark, data_dir, "documents")).drop("ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language."""
    predictions_df = identify_languages(read_corpus(spark, data_dir, "documents"))
    return predictions_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "lang_score AS score"
    )


def get_sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct segmentations of each document and add the SHA-256 digest of their decoded text."""
    documents = read_corpus(spark, data_dir, "documents")
    decoded_df = sample_segmentations(
        documents, tokenizer_path(SUBWORD_MODEL), decode=True
    )
    return decoded_df.withColumns(
        {"n_pieces": size("ids"), "decoded_sha256": sha2("text", 256)}
    ).drop("text")


def summarize_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by known format, a digest of those spans, and all spans as kind:start:end."""

    def build_span_list_expr(condition: str) -> str:
        kind_rank = f"nvl(nullif(array_position(array{tuple(FORMATS)}, kind), 0), {len(FORMATS) + 1})"
        span_struct = f"struct({kind_rank}, kind, start, concat_ws(':', kind, start, end) AS span)"
        return f"array_join(sort_array(collect_list({span_struct}) FILTER (WHERE {condition})).span, ',')"

    documents = read_corpus(spark, data_dir, "documents")
    spans = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(find_personal_data(documents), "doc_id", "left")
    )
    agg_exprs = [
        *(f"count_if(by_format AND kind = '{kind}') AS n_{kind}" for kind in FORMATS),
        f"sha2({build_span_list_expr('by_format')}, 256) AS base_sha256",
        f"{build_span_list_expr('kind IS NOT NULL')} AS spans",
        "count_if(NOT by_format) AS n_discovered",
    ]
    return spans.groupBy("doc_id").agg(*map(expr, agg_exprs))
