"""Tests for sequence packing against whole-text tokenization."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm.packing import bucket_by_length, decompose
from cardwatch.llm.queries import PACKING_TOKENIZER, get_packed_sequences
from cardwatch.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus_support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    as_dicts,
    read_rows,
    make_text_df,
)

FRAGMENTS = [
    *"as'1.é世\t\r\n\x1f\x85\xa0\u1680\u2003\u205f\u3000",
    " ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "x" * 70,
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    reference = Tokenizer.from_file(tokenizer_path(request.param))
    return reference, Encoder(reference)


def expected_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def pieces_by_document(pieces, max_length):
    """Group pieces by document, asserting that each is a full, unpadded sequence numbered in bucket order."""
    pieces = sorted(
        pieces, key=lambda piece: (piece["length"], piece["doc_id"], piece["start"])
    )
    assert [piece["sequence_id"] for piece in pieces] == list(range(len(pieces)))
    assert all(
        piece["length"] == 2 ** piece["bucket"] <= max_length and piece["offset"] == 0
        for piece in pieces
    )
    documents = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        documents[piece["doc_id"]].append(piece)
    return documents


@settings(max_examples=300, deadline=None)
@given(batch=TRICKY_TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(encoders, batch):
    reference, encoder = encoders
    ids, offsets = encoder.encode(pa.array(batch, pa.large_string()))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in batch
    ]


def test_each_sample_corpus_token_is_packed_exactly_once(
    spark, medium_tables, tokenizer
):
    documents = pieces_by_document(
        as_dicts(get_packed_sequences(spark, medium_tables)), 1024
    )
    for row in read_rows(medium_tables, "documents"):
        ids = expected_ids(tokenizer, row["text"])
        pieces = documents.pop(row["doc_id"])
        start = 0
        assert len(pieces) == len(ids) // 1024 + (len(ids) % 1024).bit_count()
        for piece in pieces:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            start += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"] : start])
        assert start == len(ids)
    assert not documents


def test_edge_case_rows_round_trip(spark, tokenizer):
    pieces_df = decompose(
        make_text_df(spark, EDGE_CASE_ROWS),
        tokenizer_path(PACKING_TOKENIZER),
        max_length=256,
    )
    documents = pieces_by_document(as_dicts(bucket_by_length(pieces_df)), 256)
    reassembled = {
        doc_id: b"".join(piece["ids"] for piece in pieces)
        for doc_id, pieces in documents.items()
    }
    assert reassembled == {
        doc_id: expected_ids(tokenizer, text).tobytes()
        for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    }


def test_empty_input_and_invalid_max_length(spark):
    assert bucket_by_length(
        decompose(make_text_df(spark, []), tokenizer_path(PACKING_TOKENIZER))
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        decompose(
            make_text_df(spark, []), tokenizer_path(PACKING_TOKENIZER), max_length=1000
        )
