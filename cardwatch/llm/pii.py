"""Personal data, found by bootstrapping from known formats to the contexts in which they appear.

Values in a known format are the seeds. A pattern such as "call me on _" is trusted as far as the distinct values
seen in it are of one kind, and an unknown identifier is believed as far as its best pattern is trusted. Repeating
this over the graph of patterns and values finds identifiers that no format describes, such as local phone numbers.
See Agichtein and Gravano, "Snowball" (2000). Everything here is built-in functions, joins and aggregates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from cardwatch.llm.corpus import TEXT_SCHEMA, deduplicate_by_id, conform_to_schema
from cardwatch.llm.expressions import bind
from cardwatch.llm.mentions import LOOK_ALIKE, entity_key, find_mentions
from cardwatch.operators.skew import skew_join
from cardwatch.session import run_concurrently
from cardwatch.storage.scratch import stage, stage_and_measure

# Beliefs have settled when this repeats. Their number would not tell: firmer ones can bring in further patterns.
BELIEFS_CHECKSUM = "bit_xor(xxhash64(entity, kind, confidence))"


@dataclass(frozen=True)
class BootstrapSettings:
    """A pattern's confidence is support / (believed + `unknown_weight` * unknown + 1), counted in distinct values.

    Its support is the belief in its best kind. So look-alikes and other kinds count fully against it, and values
    of which nothing is known count a little. It is trusted from `min_support` and `min_confidence` upwards.
    """

    iterations: int = 3
    min_support: float = 5
    min_confidence: float = 0.8
    unknown_weight: float = 0.1


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """One row per span: (doc_id, kind, start, end, confidence, by_format), in code points with `end` exclusive.

    Matches of the known formats always stand. `seeds` (kind, value) may name further identifiers, of any kind.
    An identifier that is believed anywhere is reported wherever it appears; between equally likely kinds the one
    that sorts last wins.

    Null and empty texts have no spans, and long ones are searched whole. Null and repeated ids are settled by
    `one_row_per_id`, and other columns are ignored. Copies of a text add no evidence.
    """
    mentions = stage(find_mentions(deduplicate_by_id(documents, TEXT_SCHEMA)))
    formatted = mentions.where(f"kind <> '{LOOK_ALIKE}'").withColumn(
        "confidence", lit(1.0)
    )
    believed = _propagate_beliefs(mentions, seeds, bootstrap).where(
        f"kind <> '{LOOK_ALIKE}'"
    )
    others = skew_join(
        mentions.where("kind IS NULL").drop("kind"),
        believed,
        ["entity"],
        salt_by=["doc_id"],
    )
    spans = formatted.withColumn("by_format", lit(True)).unionByName(
        others.withColumn("by_format", lit(False))
    )
    return spans.select("doc_id", "kind", "start", "end", "confidence", "by_format")


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span of `text` by its kind, as in "[EMAIL]". Overlapping spans go together under the first's kind.

    Other texts, null ones included, and all other columns stay as they are. Each doc_id must have a single text.
    """
    in_order = "PARTITION BY doc_id ORDER BY start, end DESC, kind"
    opens = f"nvl(start >= max(end) OVER ({in_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"
    merged = (
        spans.selectExpr("doc_id", "kind", "start", "end", f"{opens} AS opens")
        .selectExpr("*", f"max(if(opens, start, NULL)) OVER ({in_order}) AS first")
        .groupBy("doc_id", "first")
        .agg(
            expr(
                "struct(first AS start, max(end) AS end, max(if(opens, kind, NULL)) AS kind) AS span"
            )
        )
    )
    cuts = stage(
        merged.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("cuts"))
    )
    wrapped = documents.select("doc_id", struct("*").alias("row"))
    joined = skew_join(wrapped, cuts, ["doc_id"], "left", salt_by=["row.text"])
    replaced = bind(
        split("row.text", ""), lambda characters: _replace(characters, col("cuts"))
    )
    text = when(col("cuts").isNull(), col("row.text")).otherwise(replaced)
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _propagate_beliefs(
    mentions: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapSettings
) -> DataFrame:
    """(entity, kind, confidence) for the seeds, the look-alikes and all that trusted patterns lead to."""
    certain = mentions.where("kind IS NOT NULL").select("entity", "kind")
    if seeds is not None:
        given = conform_to_schema(seeds, {"kind": "string", "value": "string"}).dropna()
        certain = certain.union(given.select(entity_key(col("value")), "kind"))
    best_kind = expr(f"nvl(max(nullif(kind, '{LOOK_ALIKE}')), '{LOOK_ALIKE}') AS kind")
    certain, edges = run_concurrently(
        mentions.sparkSession,
        lambda: stage(
            certain.groupBy("entity").agg(best_kind, lit(1.0).alias("confidence"))
        ),
        lambda: stage(
            mentions.select("entity", explode("patterns").alias("pattern")).distinct()
        ),
    )
    beliefs, checksum = certain, None
    for _ in range(bootstrap.iterations):
        patterns, trusted = stage_and_measure(
            _find_trusted_patterns(edges, beliefs, bootstrap), "count(*)"
        )
        if not trusted:
            break
        offers = skew_join(edges, patterns, ["pattern"], salt_by=["entity"])
        best = offers.groupBy("entity").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        found = best.select("entity", "best.*").join(certain, "entity", "left_anti")
        previous, (found, checksum) = checksum, stage_and_measure(
            found, BELIEFS_CHECKSUM
        )
        beliefs = certain.unionByName(found)
        if checksum == previous:
            break
    return beliefs


def _find_trusted_patterns(
    edges: DataFrame, beliefs: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    votes = skew_join(edges, beliefs, ["entity"], "left", salt_by=["pattern"])
    # Decimal sums do not depend on the order of the rows, so a pattern at a threshold falls the same way every time.
    belief = expr("nvl(sum(CAST(confidence AS decimal(7, 6))), 0) AS belief")
    by_kind = votes.groupBy("pattern", "kind").agg(belief, count("*").alias("n"))
    totals = [
        "max(struct(belief, kind)) AS best",
        "sum(belief) AS believed",
        "sum(n) AS n",
    ]
    confidence = f"double(best.belief) / (believed + {bootstrap.unknown_weight}D * (n - believed) + 1)"
    return (
        by_kind.groupBy("pattern")
        .agg(*map(expr, totals))
        .where(
            f"best.kind <> '{LOOK_ALIKE}' AND best.belief >= {bootstrap.min_support}"
        )
        .selectExpr("pattern", "best.kind", f"{confidence} AS confidence")
        .where(col("confidence") >= bootstrap.min_confidence)
    )


def _replace(characters: Column, spans: Column) -> Column:
    def between(start: Column, end: Column) -> Column:
        return array_join(F.slice(characters, start + 1, end - start), "")

    def from_span_to_next(span: Column, index: Column) -> Column:
        next_start = coalesce(get(spans, index + 1)["start"], size(characters))
        return concat(
            lit("["), upper(span["kind"]), lit("]"), between(span["end"], next_start)
        )

    return concat(
        between(lit(0), spans[0]["start"]),
        array_join(transform(spans, from_span_to_next), ""),
    )
