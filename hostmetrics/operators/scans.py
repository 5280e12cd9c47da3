"""Window functions over a series, for use with ``Series.annotate``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Scan:
    """A window function, decomposed so that it can be computed per slice of a series and then merged.

    Attributes:
        within: evaluates the function over the window of the row's own slice.
        contribution: computes a row's input to its slice summary, given the same window.
        summarize: aggregates a slice's contributions into a summary, given each row's contribution and sort key.
        carry: computes the value carried into a slice from the summaries, over a window of all slices.
        combine: merges the results of ``within`` and ``carry`` into the final value.
        backward: whether both windows are sorted in descending order.
        ignores_copies: whether the summary is unaffected by duplicate rows.
    """

    within: Callable[[WindowSpec], Column]
    contribution: Callable[[WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False
    ignores_copies: bool = False


@dataclass(frozen=True)
class Reducer:
    """An aggregate whose partial results can be re-aggregated or merged pairwise. Nulls are ignored."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    ignores_copies: bool


SUM = Reducer(F.sum, lambda a, b: F.coalesce(a + b, a, b), ignores_copies=False)
MIN = Reducer(F.min, F.least, ignores_copies=True)
MAX = Reducer(F.max, F.greatest, ignores_copies=True)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous(column: ColumnOrName) -> Scan:
    """Return the previous row's value (``lag``), or null for the first row. The column must not contain nulls."""
    return _neighbour(as_column(column), F.lag, F.max_by)


def following(column: ColumnOrName) -> Scan:
    """Return the next row's value (``lead``), or null for the last row. The column must not contain nulls."""
    return _neighbour(as_column(column), F.lead, F.min_by)


def _neighbour(
    value: Column,
    shift: Callable[[Column], Column],
    agg_by: Callable[[Column, Column], Column],
) -> Scan:
    return Scan(
        within=lambda window: shift(value).over(window),
        contribution=lambda window: value,
        summarize=agg_by,
        carry=lambda boundary_value, window: shift(boundary_value).over(window),
        combine=F.coalesce,
        ignores_copies=True,
    )


def recent(column: ColumnOrName, count: int) -> Scan:
    """Collect the values of up to ``count`` preceding rows, oldest first. The column must not contain nulls."""

    def take_last(values: Column) -> Column:
        return F.slice(
            values, F.greatest(F.size(values) - (count - 1), F.lit(1)), count
        )

    return Scan(
        within=lambda window: F.collect_list(column).over(
            window.rowsBetween(-count, -1)
        ),
        contribution=lambda window: F.when(
            F.lead(column, count).over(window).isNull(), as_column(column)
        ),
        summarize=lambda value, sort_key: F.sort_array(
            F.collect_list(
                F.when(value.isNotNull(), F.struct(sort_key, value.alias("value")))
            )
        )["value"],
        carry=lambda tail, window: take_last(
            F.flatten(F.collect_list(tail).over(window.rowsBetween(-count, -1)))
        ),
        combine=lambda local, prior: F.coalesce(
            F.when(F.size(local) < count, take_last(F.concat(prior, local))), local
        ),
    )


def last_non_null(column: ColumnOrName) -> Scan:
    """Forward fill: return the last non-null value at or before the current row."""
    return _nearest_non_null(as_column(column), F.max_by, backward=False)


def next_non_null(column: ColumnOrName) -> Scan:
    """Backward fill: return the first non-null value at or after the current row."""
    return _nearest_non_null(as_column(column), F.min_by, backward=True)


def run_start(column: ColumnOrName, continues_run: Column) -> Scan:
    """Return the value in the first row of the current run. A run starts wherever ``continues_run`` is false or null."""
    return last_non_null(F.when(~continues_run.eqNullSafe(True), as_column(column)))


def _nearest_non_null(
    value: Column, agg_by: Callable[[Column, Column], Column], backward: bool
) -> Scan:
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        contribution=lambda window: value,
        summarize=lambda column, sort_key: agg_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
        backward=backward,
        ignores_copies=True,
    )


def running(reducer: Reducer, column: ColumnOrName, backward: bool = False) -> Scan:
    """Return the cumulative aggregate through the current row, or from the current row to the end if ``backward``."""
    return Scan(
        within=lambda window: reducer.aggregate(column).over(_running_frame(window)),
        contribution=lambda window: as_column(column),
        summarize=lambda value, sort_key: reducer.aggregate(value),
        carry=lambda summary, window: reducer.aggregate(summary).over(
            _preceding_frame(window)
        ),
        combine=reducer.merge,
        backward=backward,
        ignores_copies=reducer.ignores_copies,
    )


def overall(reducer: Reducer, column: ColumnOrName) -> Scan:
    """Return the aggregate over the whole series."""
    return Scan(
        within=lambda window: reducer.aggregate(column).over(_unbounded_frame(window)),
        contribution=lambda window: as_column(column),
        summarize=lambda value, sort_key: reducer.aggregate(value),
        carry=lambda summary, window: reducer.aggregate(summary).over(
            _unbounded_frame(window)
        ),
        combine=lambda slice_agg, series_agg: F.coalesce(series_agg, slice_agg),
        ignores_copies=reducer.ignores_copies,
    )


def running_count(condition: ColumnOrName | None = None) -> Scan:
    """Return the cumulative count of rows matching ``condition``, or the 1-based row number if it is omitted."""
    return running(SUM, _one_if(condition))


def overall_count(condition: ColumnOrName | None = None) -> Scan:
    """Count the rows in the series that match ``condition``, or all rows if it is omitted."""
    return overall(SUM, _one_if(condition))


def _one_if(condition: ColumnOrName | None) -> Column:
    return (
        F.lit(1) if condition is None else F.when(as_column(condition), 1).otherwise(0)
    )
