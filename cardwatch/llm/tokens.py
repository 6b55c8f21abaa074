"""Encode text as token IDs using a `tokenizers` file."""

import os
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardwatch.llm.arrays import binary_array, lengths_to_offsets, utf8_buffers

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 20 << 20
WORDS_PER_CALL = 256
WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces exactly the same IDs as the tokenizer, without adding special tokens.

    Byte-level BPE never merges across words, so each distinct word is encoded once and stored in `cache`, a list of
    (word, ids) batches, until the cache reaches its size limit. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer: Tokenizer, cache: list[pa.RecordBatch] | None = None):
        self._tokenizer = tokenizer
        self._known = [] if cache is None else cache
        self._token_bytes = (
            _token_sizes(tokenizer) if _encodes_words_independently(tokenizer) else None
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        if self._token_bytes is None:
            rows = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(rows), TOKEN_ID_DTYPE
            ), lengths_to_offsets(np.array([*map(len, rows)]))
        data, offsets = utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = utf8_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token IDs for each of the distinct `words`, encoding only the cache misses."""
        cache = pa.Table.from_batches(self._known, WORD_CACHE_SCHEMA)
        cache_hits = cache.filter(pc.is_in(cache["word"], words))
        new_entries = self._encode_words(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        if len(new_entries) and cache.nbytes < WORD_CACHE_BYTES:
            self._known.append(new_entries)
        lookup = pa.concat_batches([*cache_hits.to_batches(), new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.RecordBatch:
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = batched(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False), WORDS_PER_CALL
        )
        ids = np.fromiter(
            chain.from_iterable(encode([list(batch)])[0].ids for batch in batches),
            TOKEN_ID_DTYPE,
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), utf8_buffers(words)[1]
        )
        return pa.record_batch([words, binary_array(ids, offsets)], WORD_CACHE_SCHEMA)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    Splits occur at the start of ASCII whitespace, and at an ASCII digit or symbol directly after an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_space_start = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    for byte in WIDE_SPACE_BYTES:
        is_space_start[1:] &= data[:-2] != byte
    is_word_end = ((prev_bytes | 0x20) - ord("a") < 26) & (next_bytes < ord("A"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space_start | is_word_end
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = list(tokenizer.get_added_tokens_decoder().values())
    boundaries = _find_word_boundaries(
        *utf8_buffers(
            pa.array([token.content for token in added_tokens], pa.large_string())
        )
    )
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and len(boundaries) == len(added_tokens) + 1
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by ID. A byte-level vocabulary stores each byte as one character."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    lookup = np.zeros(max(sizes) + 1, np.int64)
    lookup[list(sizes)] = list(sizes.values())
    return lookup
