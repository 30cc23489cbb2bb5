"""Recency, frequency and monetary (RFM) scoring and marketing segmentation of buyers.

A buyer is identified by `customer_unique_id`, which spans all of a person's customer accounts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    row_number,
    when,
)

from martwright.functions.dates import elapsed_days, start_of_day
from martwright.functions.numeric import percent, ratio, total
from martwright.operators.orders import BUYER_KEY, PURCHASED_AT_COLUMN, filter_delivered
from martwright.operators.quintiles import BINS, QuintileBoundaries, find_quintiles
from martwright.sources.scratch import materialise

DEFAULT_SNAPSHOT = date(2018, 8, 31)


def compute_buyer_value(
    orders: DataFrame, snapshot: date, *extra_aggs: Column
) -> DataFrame:
    """Aggregate orders per buyer into last order time, frequency, spend, recency and a CLV proxy.

    Recency is measured to the start of the snapshot date, so a later order makes it negative.
    `extra_aggs` are computed in the same aggregation. Also supports streaming DataFrames.
    """
    totals = orders.groupBy(BUYER_KEY).agg(
        F.max(PURCHASED_AT_COLUMN).alias("last_order"),
        count(PURCHASED_AT_COLUMN).alias("frequency"),
        total("payment_value").alias("monetary"),
        *extra_aggs,
    )
    weighted_spend = col("monetary").cast("double") * col("frequency")
    with_recency = totals.withColumn(
        "recency_days", elapsed_days("last_order", start_of_day(snapshot))
    )
    return with_recency.withColumn(
        "clv_proxy", ratio(weighted_spend, col("recency_days") + 1)
    )


def with_rfm_scores(buyers: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add the R, F and M quintile scores (5 is best), their sum and the segment.

    Quintiles are exact by default. `tolerance` is the allowed boundary error, as a share of buyers.
    """
    buyers = materialise(buyers)
    quintiles = find_quintiles(
        buyers, ["recency_days", "frequency", "monetary"], BUYER_KEY, tolerance
    )
    scored = buyers.withColumns(
        {
            "r_score": _recency_score(quintiles["recency_days"], col("recency_days")),
            "f_score": quintiles["frequency"].by_position(
                col("frequency"), col(BUYER_KEY)
            ),
            "m_score": quintiles["monetary"].by_position(
                col("monetary"), col(BUYER_KEY)
            ),
        }
    )
    return scored.withColumns(
        {
            "rfm_score": col("r_score") + col("f_score") + col("m_score"),
            "segment": segment_from_scores("r_score", "f_score"),
        }
    )


def rfm_segments(
    fact: DataFrame, snapshot: date = DEFAULT_SNAPSHOT, tolerance: float = 0.0
) -> DataFrame:
    """Score and segment every buyer with a delivered order."""
    return with_rfm_scores(
        compute_buyer_value(filter_delivered(fact), snapshot), tolerance
    )


def assign_buyer_segments(
    fact: DataFrame, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return each buyer's segment. Segments do not depend on spend, so payments are not read."""
    buyers = materialise(
        compute_buyer_value(filter_delivered(fact), snapshot).select(
            BUYER_KEY, "recency_days", "frequency"
        )
    )
    r_score, f_score = _segment_scores(buyers, "recency_days", "frequency")
    scored = buyers.withColumns({"r_score": r_score, "f_score": f_score})
    return scored.select(
        BUYER_KEY, segment_from_scores("r_score", "f_score").alias("segment")
    )


def segment_from_scores(r_score_col: str, f_score_col: str) -> Column:
    """Map recency and frequency scores to a marketing segment using the first matching rule."""
    r_score = col(r_score_col)
    f_score = col(f_score_col)
    return (
        when(least(r_score, f_score) >= 4, "Champions")
        .when(least(r_score, f_score) >= 3, "Loyal")
        .when(r_score >= 3, "Potential Loyalists")
        .when(f_score >= 3, "At-Risk")
        .when(greatest(r_score, f_score) == 1, "Lost")
        .otherwise("Others")
    )


def compute_segment_distribution(buyers: DataFrame) -> DataFrame:
    """Return the count and percentage of buyers in each segment, largest segment first."""
    segment_counts = buyers.groupBy("segment").agg(count("*").alias("customers"))
    rank_window = Window.orderBy(desc("customers"), "segment")
    return segment_counts.withColumns(
        {
            "share_pct": percent(
                "customers", F.sum("customers").over(Window.partitionBy())
            ),
            "place": row_number().over(rank_window).cast("long"),
        }
    ).orderBy("place")


def compute_segment_migration(
    fact: DataFrame, snapshot: date = DEFAULT_SNAPSHOT, lookback_days: int = 180
) -> DataFrame:
    """Aggregate buyers and spend per segment transition in the `lookback_days` before the snapshot.

    The prior segment uses only orders placed by the start of that period; buyers with none are 'New'.
    """
    cutoff = start_of_day(snapshot - timedelta(days=lookback_days))
    is_prior_order = col(PURCHASED_AT_COLUMN) <= cutoff
    buyers = compute_buyer_value(
        filter_delivered(fact),
        snapshot,
        elapsed_days(
            F.max(when(is_prior_order, col(PURCHASED_AT_COLUMN))), cutoff
        ).alias("recency_then"),
        count_if(is_prior_order).alias("frequency_then"),
        total(when(~is_prior_order, col("payment_value"))).alias("spend_since"),
    )
    buyers = materialise(buyers.drop("last_order", "monetary", "clv_proxy"))

    has_prior_orders = col("frequency_then") > 0
    r_prior, f_prior = _segment_scores(
        buyers.filter(has_prior_orders), "recency_then", "frequency_then"
    )
    r_current, f_current = _segment_scores(buyers, "recency_days", "frequency")
    scores = {
        "r_then": r_prior,
        "f_then": f_prior,
        "r_now": r_current,
        "f_now": f_current,
    }
    scored = buyers.withColumns(scores)
    transitions = scored.groupBy(
        when(has_prior_orders, segment_from_scores("r_then", "f_then"))
        .otherwise("New")
        .alias("from_segment"),
        segment_from_scores("r_now", "f_now").alias("to_segment"),
    ).agg(count("*").alias("customers"), total("spend_since").alias("spend_since"))
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.select(
        "from_segment",
        "to_segment",
        "customers",
        percent("customers", from_segment_size).alias("share_pct"),
        "spend_since",
    )


def _recency_score(quintiles: QuintileBoundaries, recency_days: Column) -> Column:
    return BINS + 1 - quintiles.by_value(recency_days)


def _segment_scores(
    buyers: DataFrame, recency_col: str, frequency_col: str
) -> tuple[Column, Column]:
    """Return recency and frequency score expressions based on the quintiles of `buyers`."""
    quintiles = find_quintiles(buyers, [recency_col, frequency_col], BUYER_KEY)
    return (
        _recency_score(quintiles[recency_col], col(recency_col)),
        quintiles[frequency_col].by_position(col(frequency_col), col(BUYER_KEY)),
    )
