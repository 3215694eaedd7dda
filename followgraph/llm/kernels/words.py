"""Tokenize a block of UTF-8 texts into words, lowercasing A-Z by default."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from followgraph.llm.kernels.arrays import sizes_to_offsets

# Alternative sets of word separators. Both include the space, and neither splits a multi-byte character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """The words of a block, flattened in text order. Words have equal ``ids`` if and only if they are equal."""

    ids: np.ndarray
    sizes: np.ndarray
    vocabulary: pa.Array
    byte_starts: np.ndarray
    byte_stops: np.ndarray
    text_starts: np.ndarray

    def spellings(self) -> np.ndarray:
        """Return the bytes of each vocabulary word, indexed by id."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, indexed by id. Hashes are stable across blocks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.vocabulary),
        )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each value in a non-null binary column."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def iter_text_slices(text: bytes, separators: bytes, min_bytes: int) -> Iterator[slice]:
    """Yield word-aligned slices. All but the last span ``min_bytes`` bytes and extend through the next separator."""
    separator_pattern = re.compile(b"[%s]" % re.escape(separators))
    start = 0
    while match := separator_pattern.search(text, start + min_bytes):
        yield slice(start, match.end())
        start = match.end()
    yield slice(start, len(text))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, keep_case: bool = False
) -> TokenizedTexts:
    """Tokenize a non-null binary column into maximal runs of bytes that are not in ``separators``."""
    joined = b" ".join([b"", *texts.to_numpy(zero_copy_only=False), b""])
    joined = joined if keep_case else joined.lower()
    in_word = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    starts, stops = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = sizes_to_offsets(byte_sizes(texts) + 1) + 1
    sizes = np.diff(np.searchsorted(starts, text_starts))
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64),
        sizes,
        encoded.dictionary,
        starts,
        stops,
        text_starts,
    )
