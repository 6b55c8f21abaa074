"""Places in texts that may name a person, with the words around them. Built-in functions only."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    expr,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cardwatch.llm.expressions import bind, prefix_sums

CONTEXT_CHARS = 48
MIN_IDENTIFIER_LENGTH = 6

# The kind of a value that has the shape of a known format but fails its check, such as an order number.
LOOK_ALIKE = "look_alike"


class PiiFormat(NamedTuple):
    """`sign` is a cheap pattern that every match contains. `shape` and `check` are SQL on `value` and its `digits`."""

    sign: str
    pattern: str
    shape: str = "true"
    check: str = "true"


# What each decimal digit adds to a Luhn sum when it is doubled.
LUHN_DOUBLED = "0246813579"
PASSES_LUHN = f"""aggregate(
    transform(split(reverse(digits), ''), (digit, place) ->
        int(if(place % 2 = 0, digit, translate(digit, '0123456789', '{LUHN_DOUBLED}')))),
    0, (total, digit) -> total + digit) % 10 = 0"""

# Look-behinds and possessive repeats keep matching linear and off the stack; they change no match.
FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": PiiFormat(
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check="forall(split(value, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))",
    ),
    "card": PiiFormat(
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        "length(digits) BETWEEN 16 AND 19",
        PASSES_LUHN,
    ),
    "phone": PiiFormat(
        r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"
    ),
}

# Anything else that could identify: letters and digits, perhaps in joined groups, with a digit, `_` or `@`.
IDENTIFIER_FORMAT = PiiFormat(
    "[0-9_@]",
    r"(?<![\p{L}0-9])(?<![\p{L}0-9][._@/-])(?=\p{L}*+(?:[./-]\p{L}++)*+[./-]?[0-9_@])"
    r"[\p{L}0-9]++(?:(?:[._@/-]|(?<=[0-9]) (?=[0-9]))[\p{L}0-9]++)*+",
    f"length(value) >= {MIN_IDENTIFIER_LENGTH}",
)


def entity_key(value: Column) -> Column:
    """What stands for a value in intermediate tables, so that they hold none in the clear. Case is ignored."""
    return sha2(lower(value), 256)


def find_mentions(texts: DataFrame) -> DataFrame:
    """(doc_id, start, end, kind, entity, patterns) for every match of a known format and every other identifier.

    `kind` names the format, or is LOOK_ALIKE, or is null for an identifier that overlaps neither of these.
    Formats are matched independently, leftmost first, and a failing match is not tried again in part.
    `patterns` are the mention's contexts, such as "call me _", "me _ today" and "_ today or".
    """
    formats = {**FORMATS, "": IDENTIFIER_FORMAT}
    text = col("text")
    found = concat(
        *(_find_format_matches(text, name, form) for name, form in formats.items())
    )
    matches = texts.where(text.rlike(IDENTIFIER_FORMAT.sign)).select(
        "doc_id", inline(found)
    )
    has_shape = " ".join(
        f"WHEN '{name}' THEN {form.shape}" for name, form in formats.items()
    )
    kind = " ".join(
        f"WHEN '{name}' THEN if({form.check}, format, '{LOOK_ALIKE}')"
        for name, form in FORMATS.items()
    )
    mentions = (
        matches.withColumn("digits", regexp_replace("value", "[^0-9]", ""))
        .where(f"CASE format {has_shape} END")
        .select(
            "doc_id",
            "start",
            "end",
            expr(f"CASE format {kind} END").alias("kind"),
            entity_key(col("value")).alias("entity"),
            _extract_context_patterns(col("before"), col("after")).alias("patterns"),
        )
    )
    return _drop_overlapping_identifiers(mentions)


def _find_format_matches(text: Column, name: str, form: PiiFormat) -> Column:
    """A format's matches with their places, which follow from the lengths of the matches and of the gaps between."""

    def describe(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_sums(
            transform(values, lambda value, index: length(gaps[index]) + length(value))
        )
        return transform(
            ends,
            lambda end, index: struct(
                lit(name).alias("format"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(form.pattern), 0)
    parts = struct(values.alias("values"), split(text, form.pattern).alias("gaps"))
    return when(text.rlike(form.sign), bind(parts, describe)).otherwise(array())


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Up to two words on each side, as far as they are on the mention's line with no number in between."""
    left, right = (
        regexp_extract_all(lower(regexp_extract(side, edge, 0)), lit(r"\p{L}+"), 0)
        for side, edge in ((before, r"[^\n0-9]*\z"), (after, r"\A[^\n0-9]*"))
    )
    far_left, near_left = (try_element_at(left, lit(place)) for place in (-2, -1))
    near_right, far_right = (try_element_at(right, lit(place)) for place in (1, 2))
    contexts = array(
        concat(near_left, lit(" _")),
        concat(far_left, lit(" "), near_left, lit(" _")),
        concat(near_left, lit(" _ "), near_right),
        concat(lit("_ "), near_right, lit(" "), far_right),
    )
    return array_compact(contexts)


def _drop_overlapping_identifiers(mentions: DataFrame) -> DataFrame:
    is_known = col("kind").isNotNull()
    in_document = Window.partitionBy("doc_id")
    reach_of_earlier = F.max(when(is_known, col("end"))).over(
        in_document.orderBy("start")
    )
    start_of_later = F.min(when(is_known, col("start"))).over(
        in_document.orderBy(desc("start"))
    )
    overlaps = (reach_of_earlier > col("start")) | (start_of_later < col("end"))
    return (
        mentions.withColumn("hidden", overlaps)
        .where("kind IS NOT NULL OR hidden IS NOT TRUE")
        .drop("hidden")
    )
