"""Quintile scoring based on four boundary rows per measure.

Finding the boundaries needs only the measure and key columns. The full table is then scored by
comparing against literals, so it is never shuffled, regardless of the number of measures.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from martwright.operators.frames import union_all
from martwright.operators.ranking import (
    index_in_partition,
    count_rows_per_partition,
    with_position,
)
from martwright.sources.scratch import materialise

BINS = 5

# Approximate fraction of the rows searched for each exact boundary.
_BOUNDARY_MARGIN_FRACTION = 0.005
# Up to this row count, a full sort is faster than the extra jobs needed to avoid it.
MAX_ROWS_SORTED = 100_000


@dataclass(frozen=True)
class QuintileBoundaries:
    """The inclusive (value, key) upper bounds of the four lower quintiles, in ascending order."""

    boundaries: Sequence[tuple[float, object]]

    def by_position(self, value: Column, key: Column) -> Column:
        """Score 1 to 5 in equal-sized bins, breaking ties by `key`."""
        return self._score(
            [
                (value > edge) | ((value == edge) & (key > edge_key))
                for edge, edge_key in self.boundaries
            ]
        )

    def by_value(self, value: Column) -> Column:
        """Score 1 to 5, giving tied values the score of the first tied row."""
        return self._score([value > edge for edge, _ in self.boundaries])

    @staticmethod
    def _score(above_edges: list[Column]) -> Column:
        return sum(
            (is_above.cast("long") for is_above in above_edges), lit(1).cast("long")
        )


def find_quintiles(
    df: DataFrame, measures: Sequence[str], key: str, tolerance: float = 0.0
) -> dict[str, QuintileBoundaries]:
    """Find the quintile boundaries of each non-null numeric measure in a materialised DataFrame.

    Position k of n falls in quintile max(1, ceil(5 (k - 1) / (n - 1))). These are interpolated,
    right-closed quantile bins; `ntile` would distribute the remainder differently.

    For large inputs, only a small quantile summary and the rows near a boundary are shuffled.
    With a `tolerance`, only the summary is used, and each boundary may be off by up to
    `tolerance * n` positions.
    """
    # Doubles sort several times faster than wide decimals, and in the same order.
    df = df.select(key, *[col(name).cast("double") for name in measures])
    partition_sizes = count_rows_per_partition(df)
    relative_error = tolerance or (
        _BOUNDARY_MARGIN_FRACTION if sum(partition_sizes) > MAX_ROWS_SORTED else 0
    )
    step = max(
        1, int(relative_error * sum(partition_sizes) / (len(partition_sizes) + 1))
    )
    unpivoted = df.select(posexplode(array(*measures)).alias("measure", "value"), key)
    summary = (
        materialise(_build_quantile_summary(df, measures, key, step))
        if step > 1
        else unpivoted
    )
    ranked, summary_size = with_position(summary, ["measure", "value", key])

    def get_summary_rows(ranks: Sequence[int]) -> list[Row]:
        offsets = [
            index * summary_size // len(measures) for index in range(len(measures))
        ]
        return _get_rows_at_positions(
            ranked, [offset + rank for offset in offsets for rank in ranks]
        )

    if tolerance or step == 1:
        boundary_rows = get_summary_rows(
            _boundary_positions(summary_size // len(measures))
        )
    else:
        # At least j * step rows sort at or before summary row j, and fewer than `step` additional
        # rows per partition can precede it.
        target_ranks = _boundary_positions(sum(partition_sizes))
        bounds = get_summary_rows(
            [
                rank // step + shift
                for rank in target_ranks
                for shift in (-len(partition_sizes), 1)
            ]
        )
        boundary_rows = _find_rows_at_exact_ranks(
            unpivoted,
            key,
            list(zip(bounds[::2], bounds[1::2])),
            target_ranks * len(measures),
        )
    return {
        name: QuintileBoundaries(
            [
                (row["value"], row[key])
                for row in boundary_rows
                if row["measure"] == index
            ]
        )
        for index, name in enumerate(measures)
    }


def _boundary_positions(size: int) -> list[int]:
    return (
        [1 + quintile * (size - 1) // BINS for quintile in range(1, BINS)]
        if size
        else []
    )


def _get_rows_at_positions(ranked: DataFrame, positions: list[int]) -> list[Row]:
    selected = ranked.filter(col("position").isin(positions))
    rows_by_position = {row["position"]: row for row in selected.collect()}
    return [rows_by_position[position] for position in positions]


def _find_rows_at_exact_ranks(
    df: DataFrame, key: str, spans: Sequence[tuple[Row, Row]], ranks: Sequence[int]
) -> list[Row]:
    """Find the row at each rank within its measure, given a lower and upper bound row for each."""
    sort_key = struct("value", key)

    def to_sort_key(row: Row) -> Column:
        names = ("value", key)
        return struct(
            *[lit(row[n]).cast(df.schema[n].dataType).alias(n) for n in names]
        )

    below_span, in_span = [], []
    for low, high in spans:
        same_measure = col("measure") == low["measure"]
        below_span.append(same_measure & (sort_key < to_sort_key(low)))
        in_span.append(
            same_measure & sort_key.between(to_sort_key(low), to_sort_key(high))
        )
    count_exprs = [
        array(*map(count_if, conditions)) for conditions in (below_span, in_span)
    ]
    skipped_counts, span_sizes = df.agg(*count_exprs).first()

    span_ids = array_compact(array(*[when(cond, i) for i, cond in enumerate(in_span)]))
    candidates = df.filter(reduce(or_, in_span)).withColumn("span", explode(span_ids))
    ranked, _ = with_position(materialise(candidates), ["span", "value", key])
    offsets = accumulate(span_sizes, initial=0)
    return _get_rows_at_positions(
        ranked,
        [
            offset + rank - skipped
            for offset, rank, skipped in zip(offsets, ranks, skipped_counts)
        ],
    )


def _build_quantile_summary(
    df: DataFrame, measures: Sequence[str], key: str, step: int
) -> DataFrame:
    """Build a quantile summary by sorting within partitions and sampling every `step`-th row.

    Each sample represents `step` rows, and each partition has fewer than `step` uncounted rows
    below it, which bounds the rank error for any distribution. `percentile_approx` is unsuitable
    because it only accepts numbers, and most buyers tie on value and are ordered by id alone.
    """
    return union_all(
        df.select(lit(index).alias("measure"), col(name).alias("value"), key)
        .sortWithinPartitions("value", key)
        .filter(index_in_partition() % step == step - 1)
        for index, name in enumerate(measures)
    )
