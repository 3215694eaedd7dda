"""Detect and collapse periodic runs (consecutively repeated word sequences), common in generated and scraped text.

Runs never cross document boundaries, so the work is done during the scan, with no shuffle or broadcast.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
)
from followgraph.llm.kernels.lyndon_runs import (
    find_periodic_runs,
    find_repetitive_regions,
)
from followgraph.llm.kernels.words import TokenizedTexts, split_words
from followgraph.llm.support.columns import (
    evaluate_once,
    pack_columns,
    unpack_columns,
    utf8,
)
from followgraph.llm.support.spans import remove_spans
from followgraph.llm.support.tasks import map_blocks

_RUNS_SCHEMA = """n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    spans array<struct<start: int, stop: int>>"""


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and at least ``min_repeats`` repetitions of its period."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_words < 1 or self.min_repeats < 3:
            raise ValueError("A run must have at least one word and three repeats.")

    @property
    def recurring_words(self) -> int:
        """The window size, in words, for which every window of a run recurs one period earlier or later in the run.

        The worst case is the longest period that fits ``min_repeats`` times in ``min_words``, or that period plus one.
        """
        base_period = self.min_words // self.min_repeats
        return min(
            max(self.min_words, self.min_repeats * period) - 2 * period + 1
            for period in (base_period, base_period + 1)
        )


def _find_block_runs(words: TokenizedTexts, rule: RunRule) -> np.ndarray:
    """Return the starts, periods and lengths of all runs. Only repetitive regions can contain a run."""
    runs = [
        (region_start + start, period, length)
        for region_start, region_stop in find_repetitive_regions(
            words.ids, words.sizes, rule.recurring_words
        ).tolist()
        if region_stop - region_start >= rule.min_words
        for start, period, length in find_periodic_runs(
            words.ids[region_start:region_stop], rule.min_words, rule.min_repeats
        )
    ]
    return np.array(sorted(runs), np.int64).reshape(-1, 3).T


def _find_runs_and_spans(rule: RunRule, texts: pa.Array) -> pa.Array:
    words = split_words(texts, keep_case=True)
    word_offsets = sizes_to_offsets(words.sizes)
    starts, periods, lengths = _find_block_runs(words, rule)
    run_text_idx = np.searchsorted(word_offsets, starts, "right") - 1
    runs = to_struct_array(
        start=starts - word_offsets[run_text_idx], length=lengths, period=periods
    )

    start_counts, stop_counts = (
        np.bincount(starts + offset, minlength=len(words.ids) + 1)
        for offset in (periods, lengths)
    )
    span_starts, span_stops = (
        np.flatnonzero(
            np.diff(np.cumsum(start_counts - stop_counts) > 0, prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    span_text_idx = np.searchsorted(word_offsets, span_starts, "right") - 1
    text_starts = words.text_starts[span_text_idx]
    spans = to_struct_array(
        start=words.byte_stops[span_starts - 1] - text_starts,
        stop=words.byte_stops[span_stops - 1] - text_starts,
    )
    return to_struct_array(
        n_words=words.sizes,
        runs=to_list_array(runs, np.bincount(run_text_idx, minlength=len(texts))),
        spans=to_list_array(spans, np.bincount(span_text_idx, minlength=len(texts))),
    )


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``n_words``, each text's maximal ``runs``, the byte ``spans`` to remove, and the resulting ``collapsed_text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length``
    and its smallest ``period``. Runs are sorted by start and then period, and may overlap or be nested.
    Collapsing removes every word of a run after its first period, along with the preceding whitespace.

    Null and blank texts have no runs and are unchanged. Very long texts are searched in full, for periods of any
    length. Duplicate rows are preserved, empty input returns no rows, and conflicting columns are overwritten.
    """
    with_runs = pack_columns(docs).select(
        "row",
        evaluate_once(
            map_blocks(
                partial(_find_runs_and_spans, rule), _RUNS_SCHEMA, utf8("row.text")
            )
        ),
    )
    collapsed = when(
        col("row.text").isNotNull(),
        remove_spans(utf8("row.text"), col("spans")).cast("string"),
    )
    return unpack_columns(
        with_runs, "n_words", "runs", "spans", collapsed_text=collapsed
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
