"""Detect periodic runs in text using sparse dynamic programming over diagonals.

A word equal to the word ``q`` positions earlier is a match on diagonal ``q``, and ``m`` consecutive
matches form a run of ``m + q`` words with period ``q``. Words are scanned left to right, and their
earlier occurrences determine which diagonals match. Only these active diagonals track a match
length. A run is emitted as soon as an active diagonal ends with enough matches.

Two exact optimisations keep the table sparse. First, an occurrence is considered only if enough
preceding words also match to form the shortest run; lags above a thousand words need thousands of
matches and use a separate pass. Second, matches that only extend a diagonal are counted in bulk,
so a word repeated a million times takes linear rather than quadratic time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    get,
    transform,
    when,
)

from marketloom.functions.hashing import splitmix64
from marketloom.llm.arrays import (
    offsets,
    concat_ranges,
    slices_by_size,
    split_on_whitespace,
)
from marketloom.llm.corpus import temp_column_name, utf8_bytes

_RUN_FIELDS = ("start", "length", "period")
_FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed binary"

# Factor by which the maximum lag grows from one pass to the next.
_LAG_GROWTH = 1024


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Detect runs with at least ``min_words`` words and ``min_repeats`` full periods.

    Runs are maximal and are reported with their smallest period. Each task processes
    ``block_bytes`` of text and ``step_matches`` occurrences at a time; neither affects the result.
    """

    min_words: int = 6
    min_repeats: int = 4
    block_bytes: int = 4 << 20
    step_matches: int = 1 << 20

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A period shows only if it occurs at least twice")

    def detect(self, docs: DataFrame) -> DataFrame:
        """Add the periodic ``runs`` in each ``text`` and a ``collapsed`` version of the text.

        Words are split on ASCII whitespace, compared bytewise and indexed from 0. Runs may overlap,
        are sorted by ``start`` and then ``period``, and include their ``length``. Collapsing drops
        every word that falls in a run after its first period and joins the remaining words with
        single spaces.

        Null or blank text has no runs and collapses to an empty string. Long texts are scanned in
        full, with no limit on the period. All rows, including duplicates, and all columns are
        preserved, except that existing ``runs`` and ``collapsed`` columns are overwritten. Empty
        input produces empty output.
        """

        def detect_runs(texts: pa.Array) -> pa.Array:
            blocks = slices_by_size(
                pc.binary_length(texts).to_numpy(), self.block_bytes
            )
            return pa.concat_arrays(
                [self._search_block(texts[block]) for block in blocks]
            )

        temp_col = temp_column_name()
        detected_df = docs.withColumn(
            temp_col, arrow_udf(detect_runs, _FOUND)(utf8_bytes())
        )
        result = col(temp_col)
        new_columns = {
            "runs": result["runs"],
            "collapsed": result["collapsed"].cast("string"),
        }
        return detected_df.withColumns(new_columns).drop(temp_col)

    def without_loops(self, docs: DataFrame) -> DataFrame:
        """Remove from ``text`` the words that ``detect`` drops, along with their leading whitespace.

        Unlike collapsing, this preserves all other whitespace, including line and paragraph breaks.
        Null text and text without runs are unchanged. All rows and other columns are preserved.
        """

        def remove_repeats(texts: pa.Array) -> pa.Array:
            blocks = slices_by_size(
                pc.binary_length(texts).to_numpy(), self.block_bytes
            )
            runs = pa.concat_arrays(
                [self._search_block(texts[block]).field("runs") for block in blocks]
            )
            has_runs = pc.greater(pc.list_value_length(runs), 0)
            replacements = map(
                _remove_runs,
                texts.filter(has_runs).to_pylist(),
                runs.filter(has_runs).to_pylist(),
            )
            return pc.replace_with_mask(
                texts, has_runs, pa.array(replacements, texts.type)
            )

        cleaned_text = arrow_udf(remove_repeats, "binary")(utf8_bytes()).cast("string")
        return docs.withColumn("text", when(col("text").isNotNull(), cleaned_text))

    def scan(self, words: np.ndarray, word_counts: np.ndarray) -> Iterator[np.ndarray]:
        """Scan concatenated texts, yielding arrays of (start, length, period) rows as runs end."""
        lags, long_runs = range(1, _LAG_GROWTH + 1), set()
        phrases = _CandidatePhrases(
            words, word_counts, self._fewest_matches(lags.start)
        )
        while len(phrases.places):
            for runs in self._follow_diagonals(
                _Occurrences(phrases, lags, self.min_repeats)
            ):
                if lags.start > 1:
                    runs = runs[
                        [tuple(span) not in long_runs for span in runs[:, :2].tolist()]
                    ]
                long_runs.update(map(tuple, runs[runs[:, 1] > lags.stop, :2].tolist()))
                yield runs
            lags = range(lags.stop, lags.stop * _LAG_GROWTH)
            phrases.lengthen(
                self._fewest_matches(lags.start), self.min_repeats * lags.start
            )

    def _follow_diagonals(self, occurrences: _Occurrences) -> Iterator[np.ndarray]:
        phrase_length = occurrences.phrases.length
        text_start = occurrences.phrases.text_start
        diagonals = lengths = np.empty(0, np.int64)
        cursor, stride = 0, len(text_start) + 1
        for step in slices_by_size(
            occurrences.opening.counts + occurrences.ending.counts, self.step_matches
        ):
            prev_cursor = cursor
            cursor = occurrences.phrases.places[step.stop - 1] + 1
            opened, opened_at = occurrences.matches(occurrences.opening, step)
            diagonals = np.append(diagonals, opened)
            lengths = np.append(
                lengths + (cursor - prev_cursor),
                phrase_length + (cursor - 1 - opened_at),
            )

            # A diagonal can open several times per step, so pair each end with its latest opening.
            ended, ended_at = occurrences.matches(occurrences.ending, step)
            opening_keys = diagonals * stride + (cursor - lengths + phrase_length - 1)
            order = np.argsort(opening_keys)
            closed_idx = order[
                np.searchsorted(opening_keys[order], ended * stride + ended_at, "right")
                - 1
            ]
            match_counts = lengths[closed_idx] - (cursor - 1 - ended_at)
            yield self._long_enough(
                ended - text_start[ended_at], match_counts, ended_at + 1
            )
            diagonals = np.delete(diagonals, closed_idx)
            lengths = np.delete(lengths, closed_idx)

    def _fewest_matches(self, min_lag: int) -> int:
        lags = range(min_lag, min_lag + self.min_words + 1)
        return min(max(self.min_words, self.min_repeats * lag) - lag for lag in lags)

    def _long_enough(
        self, lags: np.ndarray, match_counts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return qualifying runs from ended diagonals, keeping the smallest period for each span."""
        lengths = match_counts + lags
        meets_minimum = lengths >= np.maximum(self.min_words, self.min_repeats * lags)
        runs = np.column_stack([ends - lengths, lengths, lags])[meets_minimum]
        runs = runs[np.lexsort(runs.T[::-1])]
        return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]

    def _search_block(self, texts: pa.Array) -> pa.StructArray:
        words, word_counts = split_on_whitespace(texts)
        codes = words.dictionary_encode().indices.to_numpy()
        bounds = offsets(word_counts)
        runs = np.concatenate(
            [np.empty((0, 3), np.int64), *self.scan(codes, word_counts)]
        )
        start, length, period = runs[np.lexsort([runs[:, 2], runs[:, 0]])].T

        repeat_starts = np.bincount(start + period, minlength=len(words) + 1)
        keep_mask = (
            np.cumsum(
                repeat_starts
                - np.bincount(start + length, minlength=len(repeat_starts))
            )[:-1]
            == 0
        )
        collapsed_words = pa.ListArray.from_arrays(
            offsets(keep_mask)[bounds], words.filter(keep_mask)
        )

        run_offsets = np.searchsorted(start, bounds)
        relative_start = start - np.repeat(bounds[:-1], np.diff(run_offsets))
        run_structs = pa.StructArray.from_arrays(
            [relative_start, length, period], _RUN_FIELDS
        )
        columns = [
            pa.ListArray.from_arrays(run_offsets, run_structs),
            pc.binary_join(collapsed_words, b" "),
        ]
        return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def longest_run(runs: Column | str = "runs") -> Column:
    """Return the run with the most words, breaking ties by start and period, or null if none."""
    lengths = transform(runs, lambda run: run["length"])
    return get(runs, (array_position(lengths, array_max(lengths)) - 1).cast("int"))


class _CandidatePhrases:
    """Phrases of ``length`` words that may recur within their text.

    ``places`` holds end positions. ``numbers`` holds IDs, equal exactly when text and phrase match.
    """

    def __init__(self, words: np.ndarray, word_counts: np.ndarray, length: int) -> None:
        self.words, self.length = words, length
        self.text_start, self.text_size = np.repeat(
            [offsets(word_counts)[:-1], word_counts], word_counts, 1
        )
        hashes = self.text_start.astype(np.uint64)
        for shift in range(length):
            hashes = splitmix64(hashes) + np.roll(words, shift).astype(np.uint64)
        positions = np.flatnonzero(
            np.arange(len(words)) - self.text_start >= length - 1
        )
        self.places = positions[_is_duplicated(hashes[positions])]
        self.numbers = self.text_start[self.places]
        for shift in range(length):
            self.numbers = _factorize_pairs(self.numbers, words[self.places - shift])

    def lengthen(self, length: int, min_text_words: int) -> None:
        """Extend phrases to ``length`` by doubling, in texts of at least ``min_text_words`` words."""
        self._keep(self.text_size[self.places] >= min_text_words)
        while self.length < length and len(self.places):
            shift = min(self.length, length - self.length)
            id_by_position = np.full(len(self.words), -1)
            id_by_position[self.places], prev_positions = (
                self.numbers,
                self.places - shift,
            )
            self._keep(
                (prev_positions >= self.text_start[self.places])
                & (id_by_position[prev_positions] >= 0)
            )
            self.numbers = _factorize_pairs(
                self.numbers, id_by_position[self.places - shift]
            )
            self._keep(_is_duplicated(self.numbers))
            self.length += shift

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the 1-based word code at ``offset`` from each position, or 0 outside the text."""
        relative_pos = self.places + offset - self.text_start[self.places]
        in_bounds = (relative_pos >= 0) & (relative_pos < self.text_size[self.places])
        return np.where(
            in_bounds, self.words.take(self.places + offset, mode="clip") + 1, 0
        )

    def _keep(self, mask: np.ndarray) -> None:
        self.places, self.numbers = self.places[mask], self.numbers[mask]


class _Occurrences:
    """Earlier occurrences of ``phrases`` at the given ``lags`` that open or end a diagonal.

    A diagonal between two occurrences opens if their preceding words differ and ends if their
    following words differ.
    """

    def __init__(
        self, phrases: _CandidatePhrases, lags: range, min_repeats: int
    ) -> None:
        self.phrases = phrases
        self._shortest_lag = lags.start
        self._longest_lag = np.minimum(
            phrases.text_size[phrases.places] // min_repeats, lags[-1]
        )
        # Any occurrence within the maximum lag is in the current or previous window of words.
        windows = phrases.places // lags[-1]
        current_groups, prev_groups = _factorize_pairs(
            phrases.numbers, windows + [[1], [0]]
        )
        self.opening = _NeighbourMismatches(
            current_groups, prev_groups, phrases.neighbours(-phrases.length)
        )
        self.ending = _NeighbourMismatches(
            current_groups, prev_groups, phrases.neighbours(1)
        )

    def matches(
        self, kind: _NeighbourMismatches, step: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the diagonal and position of each ``kind`` match from ``step`` to earlier words.

        A diagonal's ID is its lag plus its text's start offset, so IDs are unique across texts.
        """
        (current_idx, other_idx), positions = kind.pairs(step), self.phrases.places
        lags = positions[current_idx] - positions[other_idx]
        in_range = (lags >= self._shortest_lag) & (
            lags <= self._longest_lag[current_idx]
        )
        match_positions = positions[current_idx[in_range]]
        return (
            self.phrases.text_start[match_positions] + lags[in_range],
            match_positions,
        )


class _NeighbourMismatches:
    """Pair each occurrence with those in its current or previous group whose neighbour differs."""

    def __init__(
        self,
        current_groups: np.ndarray,
        prev_groups: np.ndarray,
        neighbours: np.ndarray,
    ) -> None:
        keys = (current_groups << 32) + neighbours
        groups = np.column_stack([current_groups, prev_groups]) << 32
        self._order = np.argsort(keys)
        matching_keys = groups + neighbours[:, None]
        lower_bound = keys[self._order].searchsorted
        self._starts = lower_bound(np.hstack([groups, matching_keys + 1]))
        self._lengths = (
            lower_bound(np.hstack([matching_keys, groups + (1 << 32)])) - self._starts
        )
        self.counts = self._lengths.sum(axis=1)

    def pairs(self, step: slice) -> tuple[np.ndarray, np.ndarray]:
        other_idx = self._order[
            concat_ranges(self._starts[step].ravel(), self._lengths[step].ravel())
        ]
        return np.repeat(np.arange(step.start, step.stop), self.counts[step]), other_idx


def _remove_runs(text: bytes, runs: list[dict[str, int]]) -> bytes:
    word_ends = [0, *(word.end() for word in re.finditer(rb"\S+", text))]
    segments = []
    cursor = 0
    for run in sorted(runs, key=lambda run: run["start"] + run["period"]):
        segments.append(text[cursor : word_ends[run["start"] + run["period"]]])
        cursor = max(cursor, word_ends[run["start"] + run["length"]])
    return b"".join([*segments, text[cursor:]])


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct pair."""
    pairs = (first << 32) + second
    return pd.factorize(pairs.ravel())[0].reshape(pairs.shape)


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated(keep=False).to_numpy()
