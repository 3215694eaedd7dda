"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from math import ceil, floor

import numpy as np


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words, size):
    """Return the n-grams of ``size`` words. A shorter, non-empty list is treated as a single n-gram."""
    return (
        [tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )


def shingles(text, size):
    return set(ngrams(split_on_whitespace(ascii_lower(text)), size))


def near_copy_groups(texts, shingle_size, threshold_percent=80):
    """Return the set of indices in each text's near-duplicate group."""
    sets = [shingles(text, shingle_size) for text in texts]
    groups = [{index} for index in range(len(texts))]
    for i, j in combinations(range(len(texts)), 2):
        n_shared = len(sets[i] & sets[j]) if groups[i] is not groups[j] else 0
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(sets[i]) + len(sets[j]) - n_shared
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    return groups


def contamination(text, items, ngram_size):
    """Return the word count, the matched word positions and the IDs of the matching benchmark items."""
    words = normalized_words(text)
    ids_by_ngram = {}
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        for ngram in ngrams(normalized_words(item_text), ngram_size):
            ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids
    return len(words), matched_positions, sorted(matched_ids)


def contiguous_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def remove_repeated_spans(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        starts = [
            i
            for i in range(len(data) - length + 1)
            if window_counts[data[i : i + length]] > 1
        ]
        removed = {
            pos
            for start, stop in contiguous_spans(set(starts))
            for pos in range(start, stop + length - 1)
        }
        yield contiguous_spans(removed), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def compute_rule_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def min_largest_partition_size(sizes, n_partitions):
    @cache
    def solve(start, n_remaining):
        if n_remaining == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:stop]), solve(stop, n_remaining - 1))
            for stop in range(start, len(sizes) + 1)
        )

    return solve(0, n_partitions)


def lyndon_factorization(symbols):
    """Return the longest Lyndon word (smaller than all of its proper suffixes) starting at each position."""
    candidates = (
        [symbols[start:stop] for stop in range(start + 1, len(symbols) + 1)]
        for start in range(len(symbols))
    )
    return [
        max(word for word in words if all(word < word[i:] for i in range(1, len(word))))
        for words in candidates
    ]


def periodic_runs(words, min_words=24, min_repeats=3):
    """Find ``(start, length, period)`` runs by trying every period in ascending order."""
    ids = np.unique_inverse(np.array(words, object)).inverse_indices
    periods = {}
    for period in range(1, len(ids) // min_repeats + 1):
        spans = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, stop in spans[
            spans[:, 1] + period - spans[:, 0] >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, stop + period - start), period)
    return sorted(
        ((*extent, period) for extent, period in periods.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def phrase_counts(rows, max_words=5):
    """Count each ``(lang, words)`` in ``(text, lang)`` rows. The empty phrase holds the language's total word count."""
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + size]
                    ] += 1
    return counts


def find_collocations(counts, min_count, absorbed_percent=100):
    """Yield ``(lang, phrase, count, score, cut, first_count, rest_count, lang_words)`` from ``phrase_counts``."""
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    absorbed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for subphrase in ngrams(words, size)
        if 100 * count >= absorbed_percent * counts[lang, subphrase]
    }
    for lang, words in candidates.keys() - absorbed:
        count, n_words = counts[lang, words], counts[lang, ()]
        splits = [
            (cut, counts[lang, words[:cut]], counts[lang, words[cut:]])
            for cut in range(1, len(words))
        ]
        weakest_split = min(
            (1000 * count * n_words // (first * rest), cut, first, rest)
            for cut, first, rest in splits
        )
        yield lang, " ".join(words), count, *weakest_split, n_words


def schedule_earliest_deadline_first(weights, n_slots):
    """Return the ``(source, block)`` for each slot, chosen by scanning every source's next block."""
    shares = [Fraction(weight) / sum(weights) for weight in weights]
    n_served = [0] * len(weights)
    schedule = []
    for slot in range(n_slots):
        released = [
            source
            for source, share in enumerate(shares)
            if floor(n_served[source] / share) <= slot
        ]
        source = min(
            released, key=lambda source: ceil((n_served[source] + 1) / shares[source])
        )
        schedule.append((source, n_served[source]))
        n_served[source] += 1
    return schedule


def baum_welch_counts(initial, transition, emission, sequences):
    """Compute expected start, transition and emission counts per state and the log10 likelihood, symbol by symbol."""
    start_counts, transition_counts, emission_counts, log_likelihood = (
        *map(np.zeros_like, (initial, transition, emission)),
        0.0,
    )
    for sequence in sequences:
        forward, scales = [], []
        for symbol in sequence:
            joint = (forward[-1] @ transition if forward else initial) * emission[
                :, symbol
            ]
            scales.append(joint.sum())
            forward.append(joint / joint.sum())
        backward = np.ones_like(initial)
        for t in reversed(range(len(sequence))):
            emission_counts[:, sequence[t]] += forward[t] * backward
            if t:
                backward_terms = (
                    transition * emission[:, sequence[t]] * backward / scales[t]
                )
                transition_counts += forward[t - 1][:, None] * backward_terms
                backward = backward_terms.sum(axis=1)
        start_counts += forward[0] * backward
        log_likelihood += np.log10(scales).sum()
    return (
        np.column_stack([start_counts, transition_counts, emission_counts]),
        log_likelihood,
    )
