"""Running sums and maxima that preserve parallelism on skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lessonlens.operators.frames import filter_not_null


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    parts: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    skip_ties: bool = False,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over the preceding rows.

    The ``parts`` columns, listed from coarse to fine, split each key into contiguous subpartitions,
    so together they must be non-decreasing in ``order``. Each subpartition is windowed separately
    and combined with the carry-over from earlier ones, which is computed recursively from one
    summary row per subpartition. A key with null ``parts`` is not split. Keys must not be null.

    With ``skip_ties``, ``order`` must be a single integer column, and rows tied with the current
    row are excluded from its window frame.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_exprs = {name: F.sum(expr) for name, expr in sums.items()}
    agg_exprs |= {name: F.max(expr) for name, expr in maxima.items()}
    partition_keys = [*keys, *parts]
    window = _preceding_window(partition_keys, order, skip_ties)
    running_exprs = {name: expr.over(window) for name, expr in agg_exprs.items()}
    local_aggregates = df.withColumns(running_exprs).fillna(0, list(sums))
    if not parts:
        return local_aggregates

    grouped = filter_not_null(df, *parts).groupBy(partition_keys)
    carry_over = with_running_aggregates(
        grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())),
        keys,
        order=parts,
        parts=parts[:-1],
        sums={_carry_column_name(name): F.col(name) for name in sums},
        maxima={_carry_column_name(name): F.col(name) for name in maxima},
    )
    return (
        local_aggregates.join(carry_over.drop(*agg_exprs), partition_keys, "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(_carry_column_name(name))
                for name in sums
            }
        )
        .withColumns(
            {name: F.greatest(name, _carry_column_name(name)) for name in maxima}
        )
        .drop(*map(_carry_column_name, agg_exprs))
    )


def _preceding_window(
    keys: Sequence[str], order: Sequence[str | Column], skip_ties: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    frame_between = window.rangeBetween if skip_ties else window.rowsBetween
    return frame_between(Window.unboundedPreceding, -1)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
