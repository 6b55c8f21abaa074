"""Document fingerprints as Merkle trees over sections, paragraphs and sentences, using only built-in Spark functions.

Every node has a SHA-256 `digest` and a `length` in code points, and all but sentences have `children`. Separators
are kept with the preceding text, so two root digests are equal if and only if the texts are.

Sections use content-defined chunking: a section ends after an empty line or a paragraph whose digest is below a
threshold. Boundaries do not depend on position, so inserting a paragraph only affects the section it falls in.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    struct,
    substr,
    transform,
    when,
)

from cardwatch.llm.expressions import bind, prefix_sums, total

PARAGRAPH_PATTERN = r"[^\n]*+\n|[^\n]++"
SENTENCE_PATTERN = r"[^.!?]*+[.!?]++\s*+|[^.!?]++"
DIGEST_CHARS = 64

# On average, one in eight paragraph digests is below this threshold.
SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text without truncation. Null and empty texts have the same root and no children."""

    def build_paragraph_node(content: Column) -> Column:
        return _build_parent_node(
            "paragraph",
            transform(
                regexp_extract_all(content, lit(SENTENCE_PATTERN), 0),
                _build_sentence_node,
            ),
        )

    paragraphs = transform(
        regexp_extract_all(coalesce(text, lit("")), lit(PARAGRAPH_PATTERN), 0),
        build_paragraph_node,
    )
    return _build_parent_node("document", bind(paragraphs, _split_into_sections))


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add or replace the columns `tree` (the Merkle tree of `text`) and `fingerprint` (its root digest).

    Reads only `text`, and does not shuffle or deduplicate rows.
    """
    return documents.withColumn("tree", build_merkle_tree(col("text"))).withColumn(
        "fingerprint", col("tree.digest")
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' distinct leaves, or 1 if their roots are equal."""

    def total_length(leaves: Column) -> Column:
        return total(
            transform(
                leaves, lambda leaf: substr(leaf, lit(DIGEST_CHARS + 1)).cast("int")
            )
        )

    def weighted_jaccard(pair: Column) -> Column:
        return total_length(array_intersect(pair[0], pair[1])) / total_length(
            array_union(pair[0], pair[1])
        )

    leaf_similarity = bind(array(_leaf_keys(tree), _leaf_keys(other)), weighted_jaccard)
    return when(tree["digest"] == other["digest"], 1.0).otherwise(leaf_similarity)


def locate_edits(versions: DataFrame) -> DataFrame:
    """Diff the `old` and `new` trees, returning (doc_id, side, start, end) for each added or removed sentence.

    Both trees are traversed level by level and shared subtrees are skipped, so moved text is not an edit. For a
    repeated sentence, the last occurrences are the unmatched ones. doc_id must be unique; a null tree counts as empty.
    """
    sides = (
        struct(lit(side).alias("side"), col(side).alias("node"))
        for side in ("old", "new")
    )
    changed = versions.where("NOT old.digest <=> new.digest")
    nodes = changed.select(
        "doc_id", inline(array(*sides)), lit(0).alias("start")
    ).repartition("doc_id")
    digest_window = Window.partitionBy("doc_id", "node.digest")
    old_count, new_count = (
        count_if(col("side") == side).over(digest_window) for side in ("old", "new")
    )
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "node.digest", "side").orderBy("start")
    )
    for _ in ("section", "paragraph", "sentence"):
        children = col("node.children")
        children_with_ends = arrays_zip(
            children.alias("node"), prefix_sums(children["length"]).alias("reach")
        )
        exploded = nodes.select("doc_id", "side", "start", inline(children_with_ends))
        exploded = exploded.selectExpr(
            "doc_id", "side", "node", "start + reach - node.length AS start"
        )
        nodes = exploded.withColumn(
            "is_surplus", occurrence > least(old_count, new_count)
        ).where("is_surplus")
    return nodes.selectExpr("doc_id", "side", "start", "start + node.length AS end")


def _digest(level: str, content: Column) -> Column:
    """Hash the content prefixed with its level, so nodes at different levels cannot collide (domain separation)."""
    return sha2(concat_ws(":", lit(level), content), 256).alias("digest")


def _build_sentence_node(content: Column) -> Column:
    return struct(_digest("sentence", content), F.length(content).alias("length"))


def _build_parent_node(level: str, children: Column) -> Column:
    def build_node(child_nodes: Column) -> Column:
        length = total(child_nodes["length"]).alias("length")
        return struct(
            _digest(level, child_nodes["digest"]), length, child_nodes.alias("children")
        )

    return bind(children, build_node)


def _split_into_sections(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        is_boundary = (paragraph["length"] == 1) | (
            paragraph["digest"] < SECTION_BOUNDARY_THRESHOLD
        )
        return when(is_boundary | (index + 1 == size(paragraphs)), index + 1)

    def build_sections(ends: Column) -> Column:
        def build_section_node(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return _build_parent_node(
                "section", F.slice(paragraphs, start + 1, end - start)
            )

        return transform(ends, build_section_node)

    return bind(array_compact(transform(paragraphs, get_section_end)), build_sections)


def _leaf_keys(tree: Column) -> Column:
    """Encode each leaf as a string of its digest followed by its length.

    Spark intersects arrays of strings in linear time, but not arrays of structs.
    """
    leaves = flatten(flatten(tree["children"]["children"])["children"])
    return transform(
        leaves, lambda leaf: concat(leaf["digest"], leaf["length"].cast("string"))
    )
