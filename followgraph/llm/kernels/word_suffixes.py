"""Extract word suffixes from a block of texts and route them to buckets by their leading words."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from followgraph.llm.kernels.arrays import (
    chain,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
    runs,
    segment_sums,
)
from followgraph.llm.kernels.words import (
    WHITE_SPACE,
    TokenizedTexts,
    iter_text_slices,
    split_words,
)

# Bytes that end a text segment. Phrases never span a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_IS_DELIMITER = bytes(code in PHRASE_DELIMITERS for code in range(256))
_SPACE = pa.scalar(b" ", pa.large_binary())
_TIE_BITS = 32
_SLICE_BYTES = 2 << 20


class BucketRouting(NamedTuple):
    """The bucket count and a hash bitmap of hot phrases, which are too frequent for a single bucket."""

    n_buckets: int
    common: np.ndarray

    def is_common(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.common[((hashes >> 6) & (len(self.common) - 1)).view(np.int64)]
            >> (hashes & 63)
        ) & 1 == 1


def join_words(
    words: TokenizedTexts, positions: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Join the words at ``positions`` into space-separated strings of ``sizes`` words each."""
    return pc.binary_join(
        to_list_array(words.vocabulary.take(words.ids[positions]), sizes), _SPACE
    ).cast(pa.binary())


class WordSuffixes:
    """The suffix from each word to the end of its segment, with lengths in ``sizes`` capped at ``max_words``.

    ``hashes[d]`` is the hash of the language and the first d + 1 words, or all words if the suffix is shorter.
    The last ``n_lookahead`` words belong to the next slice of a text. They complete suffixes but do not start any.
    """

    def __init__(
        self, texts: pa.Array, langs: pa.Array, max_words: int, n_lookahead: int = 0
    ):
        self._words = words = split_words(texts, WHITE_SPACE + PHRASE_DELIMITERS)
        joined = b"\n".join([b"", *texts.to_numpy(zero_copy_only=False), b""])
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(joined.translate(_IS_DELIMITER), bool)
        )
        segment_bounds = np.searchsorted(words.byte_starts, delimiter_offsets)
        segment_stops = np.repeat(segment_bounds[1:], np.diff(segment_bounds))
        n_suffixes = len(words.ids) - n_lookahead
        self.sizes = np.minimum(
            segment_stops[:n_suffixes] - np.arange(n_suffixes), max_words
        )

        self.per_text = np.append(words.sizes[:-1], words.sizes[-1] - n_lookahead)
        encoded = langs.dictionary_encode()
        self._langs, self._lang_of = encoded.dictionary, np.repeat(
            encoded.indices.to_numpy(), self.per_text
        )
        lang_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._langs.to_pylist()), np.uint64
        )
        word_hashes = words.hashes()[words.ids]
        prefix_hashes = lang_hashes[self._lang_of]
        self.hashes = []
        for depth in range(max_words):
            prefix_hashes = np.where(
                self.sizes > depth,
                chain(prefix_hashes, np.roll(word_hashes, -depth)[:n_suffixes]),
                prefix_hashes,
            )
            self.hashes.append(prefix_hashes)

    def _routed(
        self, routing: BucketRouting, salt: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's bucket, keyed by its shortest non-hot prefix, and the word count of its hot prefix.

        A suffix whose prefixes are all hot can go to any bucket, so its key is salted with ``salt``.
        """
        hot_prefix_sizes = np.zeros(len(self.sizes), np.int8)
        active = np.arange(len(self.sizes))
        keys = np.empty(len(self.sizes), np.uint64)
        for depth, hashes in enumerate(self.hashes):
            active = active[self.sizes[active] > depth]
            keys[active] = hashes[active]
            active = active[routing.is_common(keys[active])]
            hot_prefix_sizes[active] += 1
        keys[hot_prefix_sizes == self.sizes] += np.uint64(salt)
        return (keys % routing.n_buckets).view(np.int64), hot_prefix_sizes

    def _merged(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate suffixes and return their indices, sorted by group, with their occurrence counts.

        Hashes only make duplicates adjacent; equality is verified on the word ids.
        """
        order = np.argsort(
            group_ids << _TIE_BITS
            | (self.hashes[-1] >> (64 - _TIE_BITS)).view(np.int64)
        )
        is_run_start = (
            run_start_mask(self.hashes[-1][order])
            | run_start_mask(group_ids[order])
            | run_start_mask(self.sizes[order])
        )
        candidates = np.flatnonzero(~is_run_start)
        sizes = self.sizes[order[candidates]]
        differs = (
            self._words.ids[concat_ranges(order[candidates], sizes)]
            != self._words.ids[concat_ranges(order[candidates - 1], sizes)]
        )
        is_run_start[candidates[segment_ids(sizes)[differs]]] = True
        return order[is_run_start], np.diff(
            np.flatnonzero(is_run_start), append=len(order)
        )

    def parcels(self, routing: BucketRouting, salt: int) -> pa.RecordBatch:
        """Return one row per bucket and language, with its deduplicated suffixes concatenated in ``words``."""
        buckets, hot_prefix_sizes = self._routed(routing, salt)
        group_keys = pa.array(
            buckets * len(self._langs) + self._lang_of
        ).dictionary_encode()
        group_ids = group_keys.indices.to_numpy().astype(np.int64)
        unique_indices, weights = self._merged(group_ids)
        (group_starts, group_sizes), sizes = (
            runs(group_ids[unique_indices]),
            self.sizes[unique_indices],
        )
        return pa.record_batch(
            {
                "bucket": buckets[unique_indices[group_starts]].astype(np.int32),
                "lang": self._langs.take(
                    self._lang_of[unique_indices[group_starts]]
                ).cast(pa.binary()),
                "words": join_words(
                    self._words,
                    concat_ranges(unique_indices, sizes),
                    segment_sums(sizes, group_sizes),
                ),
                "sizes": to_list_array(sizes.astype(np.int8), group_sizes),
                "weights": to_list_array(weights.astype(np.int32), group_sizes),
                "n_scattered": to_list_array(
                    hot_prefix_sizes[unique_indices], group_sizes
                ),
            }
        )


def iter_suffix_chunks(
    texts: pa.Array, langs: pa.Array, max_words: int
) -> Iterator[WordSuffixes]:
    """Yield chunks that cover each suffix of a block once. A single-text block may be huge, so it is sliced."""
    if len(texts) > 1:
        yield WordSuffixes(texts, langs, max_words)
        return
    text = texts[0].as_py()
    separators = WHITE_SPACE + PHRASE_DELIMITERS
    lookahead_pattern = re.compile(
        rb"(?:[ \t]*+[^%s]++){0,%d}" % (re.escape(separators), max_words - 1)
    )
    for text_slice in iter_text_slices(text, separators, _SLICE_BYTES):
        lookahead = lookahead_pattern.match(text, text_slice.stop)[0]
        yield WordSuffixes(
            pa.array([text[text_slice] + lookahead]),
            langs,
            max_words,
            len(lookahead.split()),
        )
