"""A content-addressed web archive. Payloads are deduplicated by SHA-256 and stored separately from the raw headers."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    octet_length,
    raise_error,
    sha2,
    upper,
    when,
    xxhash64,
)

from cardwatch.llm.corpus import PAGE_SCHEMA, deduplicate_by_id, conform_to_schema
from cardwatch.llm.warc import (
    IDENTICAL_PAYLOAD_PROFILE,
    RECORD_END,
    hex_to_base32,
    extract_header_field,
    build_header,
    encode_target_uri,
    extract_warc_header,
)
from cardwatch.operators.bloom import apply_bloom_filter, bloom_semi_join
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage, stage_and_measure
from cardwatch.storage.table import Table

PAGE_URN = "urn:x-page:"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
HEADER_SCHEMA = {"address": "string", "sha1": "string", "head": "binary"}
PAYLOAD_SCHEMA = {"address": "string", "payload": "binary"}


@dataclass(frozen=True)
class Archive:
    """Two tables in `folder`: record `headers`, and the `payloads` they reference by content address.

    Supports multiple crawls but only one writer at a time. Each crawl adds only payloads not already stored.
    A crawl's headers are committed last and atomically, so they never reference a missing payload. Writes are
    idempotent: storing a crawl under the same name replaces it, so an interrupted job can safely be rerun.
    """

    spark: SparkSession
    folder: str

    def store_records(self, records_df: DataFrame, crawl: str) -> None:
        """Store existing records (head, payload), e.g. from `read_warc_files`, so they can be restored byte for byte.

        A revisit record is linked to the payload, from this or an earlier crawl, whose computed SHA-1 matches its
        declared digest. Without exactly one match, its payload stays empty. Null payloads are treated as empty, rows
        with a null head are dropped, and duplicate records are preserved.
        """
        records_df = conform_to_schema(
            records_df, {"head": "binary", "payload": "binary"}
        ).where("head IS NOT NULL")
        hashed_df = _with_content_address(records_df)
        headers_df = stage(
            hashed_df.selectExpr("address", "sha1(payload) AS sha1", "head")
        )
        self._store_payloads(hashed_df, headers_df.groupBy("address").count())
        self._headers.append(self._link_revisits(headers_df), crawl)

    def store_pages(
        self,
        pages_df: DataFrame,
        crawl: str,
        captured_at: datetime = UNKNOWN_TIME,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Store one record per page (page_id, url, html), with the UTF-8 encoded html as its payload.

        Among input pages with identical payloads of at least `min_revisit_bytes`, the lowest page_id becomes a response
        and the rest become revisits. Null html is treated as empty and a null url as about:blank. `deduplicate_by_id`
        handles null and duplicate ids. Extra columns are ignored, and empty input produces an empty archive.
        """
        pages_df = deduplicate_by_id(pages_df, PAGE_SCHEMA).selectExpr(
            "page_id", "url", "CAST(html AS binary) AS payload"
        )
        hashed_df = _with_content_address(pages_df)
        metadata_exprs = [
            "page_id",
            "url",
            "address",
            "sha1(payload) AS sha1",
            "length(payload) AS size",
        ]
        metadata_df = stage(hashed_df.selectExpr(*metadata_exprs))
        ref_counts_df = metadata_df.groupBy("address").agg(
            count("*").alias("count"), F.min("page_id").alias("first")
        )
        duplicate_keys_df = self._store_payloads(hashed_df, ref_counts_df)
        joined_df = skew_join(
            metadata_df, duplicate_keys_df, ["address"], "left", salt_by=["page_id"]
        )
        original_id = expr(
            f"if(first < page_id AND size >= {min_revisit_bytes}, first, NULL)"
        )
        self._headers.append(
            joined_df.withColumn("head", _build_page_header(original_id, captured_at)),
            crawl,
        )

    def crawls(self) -> list[str]:
        """Return the names of the stored crawls, ordered by when each was last written."""
        return [part.batch for part in self._headers.parts()]

    def records(self, crawl: str | None = None) -> DataFrame:
        """Reassemble the records of one crawl or all crawls, returning (address, record, payload).

        For a revisit, `record` has no body and `payload` holds the original page's payload. The job fails if a
        payload is missing or no longer matches its stored digest. When reading a single crawl, only that crawl's
        payloads are shuffled.
        """
        headers_df = self._headers.read()
        payloads_df = self._payloads.read()
        if crawl is not None:
            headers_df = self._headers.read_batch(crawl)
            payloads_df = bloom_semi_join(payloads_df, headers_df, "address")
        joined_df = skew_join(
            headers_df,
            _with_integrity_flag(payloads_df),
            ["address"],
            "left",
            salt_by=["head"],
        )
        integrity_error = raise_error(
            concat(lit("missing or damaged payload "), "address")
        )
        verified_df = joined_df.withColumn(
            "payload", when(col("intact"), col("payload")).otherwise(integrity_error)
        )
        warc_header = extract_warc_header(col("head"))
        content_length = extract_header_field(warc_header, "Content-Length").try_cast(
            "bigint"
        )
        body_length = (
            octet_length(warc_header)
            + len(RECORD_END)
            + content_length
            - length("head")
        )
        body = when(body_length == 0, lit(b"")).otherwise(col("payload"))
        return verified_df.select(
            "address",
            concat("head", body, lit(RECORD_END.encode())).alias("record"),
            "payload",
        )

    def payloads(self) -> DataFrame:
        """Return (address, payload, intact) for all payloads. `intact` is true if the digest matches the address."""
        return _with_integrity_flag(self._payloads.read())

    @property
    def _headers(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/headers", HEADER_SCHEMA, compression="zstd"
        )

    @property
    def _payloads(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/payloads", PAYLOAD_SCHEMA, compression="zstd"
        )

    def _store_payloads(
        self, hashed_df: DataFrame, ref_counts_df: DataFrame
    ) -> DataFrame:
        """Write each new payload once and return the rows of `ref_counts_df` (address, count) with count > 1.

        Only duplicated payloads are grouped, and each task deduplicates its copies map-side first.
        """
        duplicate_keys_df, duplicate_key_count = stage_and_measure(
            ref_counts_df.where("count > 1"), "count(*)"
        )
        salted_df = hashed_df.withColumn(
            "salt", xxhash64(*hashed_df.drop("payload").columns)
        )
        if self._payloads.exists():
            existing_keys_df = stage(
                bloom_semi_join(
                    self.payloads().select("address"), ref_counts_df, "address"
                )
            )
            salted_df = skew_join(
                salted_df, existing_keys_df, ["address"], "left_anti", salt_by=["salt"]
            )
        payloads_df = salted_df.select("address", "payload")
        if duplicate_key_count:
            unique_df, duplicates_df = (
                skew_join(
                    salted_df, duplicate_keys_df, ["address"], how, salt_by=["salt"]
                ).select("address", "payload")
                for how in ("left_anti", "left_semi")
            )
            payloads_df = unique_df.union(duplicates_df.dropDuplicates(["address"]))
        self._payloads.publish(
            self._payloads.write(payloads_df), replacing=lambda part: False
        )
        return duplicate_keys_df

    def _link_revisits(self, headers_df: DataFrame) -> DataFrame:
        """Assign each revisit its original's digests. Originals are matched on their computed, not declared, digest."""
        warc_header = extract_warc_header(col("head"))
        is_revisit = (extract_header_field(warc_header, "WARC-Type") == "revisit") & (
            col("address") == sha2(lit(b""), 256)
        )
        parsed_df = headers_df.withColumn(
            "digest",
            when(
                is_revisit,
                upper(extract_header_field(warc_header, "WARC-Payload-Digest")),
            ),
        )
        revisits_df = parsed_df.where("digest IS NOT NULL")
        digests_df, digest_count = stage_and_measure(
            revisits_df.select("digest").distinct(), "count(*)"
        )
        if not digest_count:
            return headers_df
        candidates_df = headers_df.unionByName(self._headers.read()).withColumn(
            "digest", upper(_payload_digest())
        )
        matched_df = skew_join(
            apply_bloom_filter(candidates_df, digests_df),
            digests_df,
            ["digest"],
            "left_semi",
            salt_by=["head"],
        )
        unique_match = expr(
            "if(min(address) = max(address), min(struct(address, sha1)), NULL) AS original"
        )
        originals_df = stage(matched_df.groupBy("digest").agg(unique_match))
        linked_df = skew_join(
            revisits_df, originals_df, ["digest"], "left", salt_by=["head"]
        ).selectExpr(
            "nvl(original.address, address) AS address",
            "nvl(original.sha1, sha1) AS sha1",
            "head",
        )
        return parsed_df.where("digest IS NULL").drop("digest").unionByName(linked_df)


def _with_integrity_flag(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.withColumn("intact", expr("sha2(payload, 256) <=> address"))


def _payload_digest() -> Column:
    """Format the `sha1` column as a WARC-Payload-Digest value."""
    return concat(lit("sha1:"), hex_to_base32(col("sha1")))


def _with_content_address(df: DataFrame) -> DataFrame:
    filled_df = df.withColumn("payload", coalesce("payload", lit(b"")))
    return filled_df.withColumn("address", sha2("payload", 256))


def _build_page_header(original_id: Column, captured_at: datetime) -> Column:
    """Build a page's WARC and HTTP headers: a response if `original_id` is null, otherwise a revisit of that page."""

    def format_record_id(page_id: Column) -> Column:
        return concat(lit(f"<{PAGE_URN}"), page_id.cast("string"), lit(">"))

    http_header = build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_fields = {
        "WARC-Type": when(original_id.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": format_record_id(col("page_id")),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": encode_target_uri(col("url")),
        "WARC-Refers-To": format_record_id(original_id),
        "WARC-Profile": when(original_id.isNotNull(), IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Payload-Digest": _payload_digest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(original_id.isNull(), col("size")).otherwise(0),
    }
    return concat(build_header("WARC/1.1", warc_fields), http_header)
