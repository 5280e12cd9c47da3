"""Incremental pairwise correlation between two sets of time series with missing values."""

import numpy as np

# A centered sum of squares below this fraction of the raw sum of squares may be floating-point cancellation error.
_MIN_SPREAD = 1e-4


class PairMoments:
    """Running count, means and centered sums for each pair of left and right series, over their shared time steps."""

    def __init__(self, size: int):
        self.count = np.zeros((size, size))
        self._means = np.zeros((2, size, size))
        self._sums = np.zeros((3, size, size))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge a batch of (series, time) arrays, with NaN for missing values (Chan, Golub and LeVeque, 1979)."""
        overlap_mask = np.isfinite(left).any(axis=0) & np.isfinite(right).any(axis=0)
        count, means, centered_sums = _moments(
            left[:, overlap_mask], right[:, overlap_mask]
        )
        batch_weight = count / np.maximum(self.count + count, 1)
        mean_delta = means - self._means
        self._sums += centered_sums + _products(*mean_delta) * self.count * batch_weight
        self._means += mean_delta * batch_weight
        self.count += count

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either series is constant over the shared time steps."""
        xx, yy, xy = self._sums
        return (xy / np.sqrt(np.where(xx * yy > 0, xx * yy, np.nan))).clip(-1, 1)


def _moments(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute moments with matrix products, then recompute numerically unstable low-variance pairs from their values."""
    (has_x, x), (has_y, y) = (
        (np.isfinite(side).astype(float), np.nan_to_num(side)) for side in (left, right)
    )
    count = has_x @ has_y.T
    means = np.array([x @ has_y.T, has_x @ y.T]) / np.maximum(count, 1)
    raw_sums = np.array([(x * x) @ has_y.T, has_x @ (y * y).T, x @ y.T])
    centered_sums = raw_sums - _products(*means) * count
    is_unstable = (centered_sums[:2] < _MIN_SPREAD * raw_sums[:2]).any(axis=0)
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        means[:, row, is_unstable[row]], centered_sums[:, row, is_unstable[row]] = (
            _exact_moments(left[row], right[is_unstable[row]])
        )
    return count, means, centered_sums


def _exact_moments(
    left_row: np.ndarray, right_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute moments relative to each series' minimum shared value, so constants get an exact mean and zero variance."""
    paired_values = np.where(
        np.isnan(left_row + right_rows),
        np.nan,
        np.broadcast_arrays(left_row, right_rows),
    )
    minimums = np.nanmin(paired_values, axis=2, keepdims=True)
    shifted_means = np.nanmean(paired_values - minimums, axis=2, keepdims=True)
    return (minimums + shifted_means)[:, :, 0], np.nansum(
        _products(*(paired_values - minimums - shifted_means)), axis=2
    )


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.array([x * x, y * y, x * y])
