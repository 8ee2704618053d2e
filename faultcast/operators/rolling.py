"""Rolling statistics over the last ``n`` rows of each series within a sorted Spark partition.

Spark recomputes a sliding frame from scratch for every row and column. This module vectorizes the work
over a whole Arrow batch. Each frame is split into equal segments and only the latest is aggregated; older
segments are lagged copies of that aggregate. For a 32-row frame, this is a quarter of the work.
No running total is kept between frames, so each result depends only on the values in its own frame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SEGMENTS = 4


def roll_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    depth: int,
    compute: Callable[[pa.Table, np.ndarray], dict[str, pa.Array]],
) -> Iterator[pa.RecordBatch]:
    """Append the columns from ``compute(table, position)``, with a lookback of ``depth`` rows across batches.

    Rows with equal ``keys`` must be contiguous and sorted. ``position`` is the 1-based row number within
    the series; values above ``depth`` only guarantee at least ``depth`` preceding rows.
    """
    lookback_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*lookback_batches, batch]).combine_chunks()
        key_codes = [
            pc.dictionary_encode(table[key].chunk(0), "encode").indices.to_numpy()
            for key in keys
        ]
        is_series_start = np.diff(key_codes, prepend=-1).any(axis=0)
        index = np.arange(len(table))
        new_columns = compute(
            table, index - np.maximum.accumulate(index * is_series_start) + 1
        )
        trimmed_columns = (
            column[len(table) - len(batch) :] for column in new_columns.values()
        )
        yield pa.record_batch(
            [*batch.columns, *trimmed_columns], [*batch.schema.names, *new_columns]
        )
        lookback_batches = table[-depth:].to_batches()


class RollingStatistics:
    """Rolling statistics for one column, given each row's ``position`` in its series.

    Aggregates require a full frame unless noted otherwise. Set ``assume_non_null`` only if the column
    has no nulls; the sum of first differences then reduces to a single subtraction.
    """

    def __init__(
        self,
        column: pa.ChunkedArray,
        position: np.ndarray,
        n: int,
        assume_non_null: bool = False,
    ) -> None:
        self._values = column.to_numpy().astype(float)
        self._is_known = column.is_valid().to_numpy()
        self._position = position
        self._n = n
        self._complete = assume_non_null
        self._size = n // max(
            n_segments
            for n_segments in range(1, _MAX_SEGMENTS + 1)
            if n % n_segments == 0
        )
        self._is_full = self._count(self._is_known) == n
        self._sums = self._segments(
            sum(_iter_trailing_windows(self._values, self._size))
        )

    def mean(self) -> pa.Array:
        """Return the rolling mean, or null if the frame has fewer than ``n`` non-null values."""
        return pa.array(sum(self._sums) / self._n, mask=~self._is_full)

    def max(self) -> pa.Array:
        """Return the rolling maximum, or null if the frame has fewer than ``n`` non-null values."""
        segment_maxima = self._segments(
            reduce(np.maximum, _iter_trailing_windows(self._values, self._size))
        )
        return pa.array(reduce(np.maximum, segment_maxima), mask=~self._is_full)

    def std_pop(self) -> pa.Array:
        """Return the population standard deviation, or 0 if the frame has fewer than ``n`` non-null values."""
        return pa.array(np.where(self._is_full, np.sqrt(self._variance()), 0.0))

    def std_samp(self) -> pa.Array:
        """Return the sample standard deviation, or null if ``n < 2`` or fewer than ``n`` values are non-null."""
        return pa.array(
            np.sqrt(self._variance() * self._n / (self._n - 1)),
            mask=~self._is_full | (self._n < 2),
        )

    def difference(self) -> pa.Array:
        """Return the first difference: each value minus the previous one."""
        return pa.array(self._change(1), mask=~self._has_change(1))

    def trend(self) -> pa.Array:
        """Return the mean of the non-null first differences in the last ``n`` rows, or 0 if there are none."""
        return pa.array(self._trend())

    def trend_strict(self) -> pa.Array:
        """Return :meth:`trend` where all ``n`` differences exist (which needs ``n + 1`` rows), and null elsewhere."""
        return pa.array(
            self._trend(), mask=~(self._is_full & self._has_change(self._n))
        )

    def _trend(self) -> np.ndarray:
        if self._complete:
            n_diffs = np.minimum(self._position - 1, self._n)
            diff_sum = self._values - self._values[np.arange(len(n_diffs)) - n_diffs]
        else:
            has_diff = self._has_change(1)
            n_diffs = self._count(has_diff)
            diffs = _iter_trailing_windows(
                np.where(has_diff, self._change(1), 0.0), self._n
            )
            diff_sum = sum(
                np.where(self._position >= self._n - i, diff, 0.0)
                for i, diff in enumerate(diffs)
            )
        return diff_sum / np.maximum(n_diffs, 1)

    def _variance(self) -> np.ndarray:
        """Return the population variance as the sum of within-segment and between-segment variance.

        Segment sums are taken relative to the latest segment to avoid catastrophic cancellation.
        """
        mean = m2 = 0.0
        for count, value in enumerate(
            _iter_trailing_windows(self._values, self._size), 1
        ):
            delta = value - mean
            mean_update = delta / count
            mean = mean + mean_update
            m2 = m2 + delta * (delta - mean_update)
        n_segments = len(self._sums)
        shifted_sums = [segment_sum - self._sums[0] for segment_sum in self._sums[1:]]
        between_sum_sq = (
            sum(x * x for x in shifted_sums) - sum(shifted_sums) ** 2 / n_segments
        )
        variance = (
            sum(self._segments(m2 / self._size)) + between_sum_sq / self._size**2
        ) / n_segments
        # Overflow in the squared terms gives inf - inf = NaN, so report it as infinite variance.
        return np.where(np.isnan(variance), np.inf, variance)

    def _segments(self, segment_agg: np.ndarray) -> list[np.ndarray]:
        return [np.roll(segment_agg, lag) for lag in range(0, self._n, self._size)]

    def _change(self, lag: int) -> np.ndarray:
        return self._values - np.roll(self._values, lag)

    def _has_change(self, lag: int) -> np.ndarray:
        return self._is_known & np.roll(self._is_known, lag) & (self._position > lag)

    def _count(self, mask: np.ndarray) -> np.ndarray:
        """Count the rows in each frame where ``mask`` is true."""
        prefix_sums = np.r_[0, mask.cumsum()]
        return (
            prefix_sums[1:]
            - prefix_sums[
                np.arange(1, len(prefix_sums)) - np.minimum(self._position, self._n)
            ]
        )


def _iter_trailing_windows(values: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Yield ``values`` at each lag from ``n - 1`` down to 0, zero-padded and ignoring series boundaries."""
    padded = np.r_[np.zeros(n - 1), values]
    return (padded[start : start + len(values)] for start in range(n))
