"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from random import Random

from cardwatch.llm.mentions import find_mentions
from cardwatch.llm.pii import BootstrapSettings, find_personal_data, redact
from cardwatch.llm.queries import summarize_pii
from tests.llm.corpus_support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    read_rows,
    table,
    make_text_df,
)
from tests.support import to_multiset, get_executed_plan

VALID_CARD_NUMBER = "4111 1111 1111 1111"
INVALID_CARD_NUMBER = "4111 1111 1111 1112"


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        16 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def plain_spans(text):
    matches = (
        (kind, is_valid, m)
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


def collect_detected_spans(spark, lines, **options):
    spans = (
        find_personal_data(make_text_df(spark, enumerate(lines)), **options)
        .where("NOT by_format")
        .collect()
    )
    return sorted(
        (span.kind, lines[span.doc_id][span.start : span.end]) for span in spans
    )


def test_sample_corpus_matches_reference_regexes(spark, medium_tables):
    expected = []
    for row in read_rows(medium_tables, "documents"):
        spans = plain_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert to_multiset(summarize_pii(spark, medium_tables)) == to_multiset(expected)


def test_fuzzed_texts_match_reference_regexes_without_python_udfs(spark):
    rng = Random(1)
    fragments = [
        *"a@.-+_ ()7é🦔\n",
        "x@y.z",
        "1.2.3",
        "256",
        "00000000000009",
        "+1 (555) 010",
        VALID_CARD_NUMBER,
        INVALID_CARD_NUMBER,
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(3000)
    ]
    spans_df = (
        find_personal_data(make_text_df(spark, rows))
        .where("by_format")
        .select("doc_id", "kind", "start", "end")
    )
    assert to_multiset(spans_df) == to_multiset(
        (doc_id, *span) for doc_id, text in rows for span in plain_spans(text)
    )
    assert not re.search(
        "EvalPython|MapInArrow",
        get_executed_plan(find_mentions(make_text_df(spark, rows))),
    )


def test_bootstrapping_discovers_identifiers_iteratively(spark, at_any_size):
    local_phones = [f"555 01{number:02}" for number in range(8)]
    lines = [f"Please call me on +1 555 010 99{number:02}." for number in range(30)]
    lines += [f"Call me on {number}" for number in local_phones] + [
        f"Fax: {number}" for number in [*local_phones, "77-0199"]
    ]
    lines += [
        "Seen before: 555 0100",
        f"call me on {INVALID_CARD_NUMBER}",
        "Order 123456 has shipped",
        "Call me on Monday",
    ]
    first_iteration_spans = sorted(
        ("phone", number) for number in [*local_phones, *local_phones, "555 0100"]
    )
    assert (
        collect_detected_spans(spark, lines, bootstrap=BootstrapSettings(iterations=1))
        == first_iteration_spans
    )
    assert collect_detected_spans(spark, lines) == [
        *first_iteration_spans,
        ("phone", "77-0199"),
    ]


def test_bootstrapping_continues_when_only_confidence_increases(spark):
    local_phones = [f"555 01{number:02}" for number in range(6)]
    lines = [f"call +1 555 010 99{number:02}" for number in range(7)]
    lines += [f"call {number}" for number in local_phones] + [
        f"fax {number}" for number in [*local_phones, "77-0199"]
    ]
    assert collect_detected_spans(spark, lines) == sorted(
        ("phone", number) for number in [*local_phones, *local_phones, "77-0199"]
    )


def test_bootstrapping_ignores_ambiguous_contexts_and_duplicates(spark):
    lines = [
        f"see user{number}@example.com\nsee 10.0.0.{number}" for number in range(20)
    ]
    lines += ["write to one@example.com"] * 50 + ["see ABC-1234", "write to DEF-5678"]
    assert collect_detected_spans(spark, lines) == []


def test_custom_seeds_add_new_pii_kind(spark):
    lines = [f'token = "key_{number:04}"' for number in range(8)]
    seed_rows = [("secret", f"KEY_{number:04}") for number in range(6)] + [
        (None, "x"),
        ("secret", None),
    ]
    seeds_df = table(spark, {"kind": "string", "value": "string"}, seed_rows)
    assert collect_detected_spans(spark, lines, seeds=seeds_df) == [
        ("secret", f"key_{number:04}") for number in range(8)
    ]


def test_edge_case_and_adversarial_texts(spark):
    adversarial_texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a." * 200_000 + " 1@",
        "+1" + "(" * 300_000,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(adversarial_texts, 10),
        *[(20, f"{LONG_TEXT} 10.0.0.1")] * 2,
        (21, "a@b.c " * 20_000),
    ]
    spans_df = find_personal_data(make_text_df(spark, rows))
    assert to_multiset(spans_df.groupBy("doc_id").count()) == to_multiset(
        [(20, 1), (21, 20_000)]
    )
    assert spans_df.where("doc_id = 20").first().start == len(LONG_TEXT) + 1


def test_redaction(spark):
    cases = {
        f"🦔 a@example.com, {VALID_CARD_NUMBER} or 10.0.0.1": "🦔 [EMAIL], [CARD] or [IP]",
        "10.0.0.1@example.com+1 555 010 9999!": "[EMAIL][PHONE]!",
        "+1 555 010.0.0.1@example.com stays": "[PHONE] stays",
        f"order {INVALID_CARD_NUMBER}": f"order {INVALID_CARD_NUMBER}",
        "": "",
        None: None,
    }
    documents_df = make_text_df(spark, enumerate(cases))
    redacted_df = redact(documents_df, find_personal_data(documents_df))
    assert redacted_df.columns == documents_df.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        enumerate(cases.values())
    )
    assert redact(
        make_text_df(spark, []), find_personal_data(make_text_df(spark, []))
    ).isEmpty()
