"""Buyer segmentation, cohort and customer reach queries."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import categories, cohorts, rfm
from martwright.operators.frames import cast_decimals_to_double
from martwright.plans.reach import read_customer_reach, write_buyer_sketches
from martwright.queries.inputs import create_table_folder, load_order_fact, table

APPROXIMATE_TOLERANCE = 0.005


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM metrics, exact quintile scores and segment."""
    return cast_decimals_to_double(rfm.rfm_segments(load_order_fact(spark, data_dir)))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores without a global sort; quintile boundaries have at most 0.5% rank error."""
    scores = rfm.rfm_segments(
        load_order_fact(spark, data_dir), tolerance=APPROXIMATE_TOLERANCE
    )
    return cast_decimals_to_double(scores).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "segment",
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers in each segment, largest first."""
    return rfm.compute_segment_distribution(
        rfm.assign_buyer_segments(load_order_fact(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment transitions over the last 180 days, with buyer spend in that period."""
    return cast_decimals_to_double(
        rfm.compute_segment_migration(load_order_fact(spark, data_dir))
    )


def segment_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin by segment and product category."""
    fact = load_order_fact(spark, data_dir)
    items = table(spark, data_dir, "order_items")
    products = table(spark, data_dir, "products")
    margins = categories.segment_category_margin(
        fact, rfm.assign_buyer_segments(fact), items, products
    )
    return cast_decimals_to_double(margins)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for cohorts defined by first-purchase month."""
    return cohorts.cohort_retention(load_order_fact(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix of the latest twelve cohorts for months 0 to 6."""
    return cohorts.build_cohort_matrix(cohort_retention(spark, data_dir))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean retention of the latest twelve cohorts at months 0, 1 and 3."""
    return cohorts.summarise_retention(cohort_matrix(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's cumulative GMV per acquired buyer by months since acquisition."""
    return cast_decimals_to_double(
        cohorts.compute_cohort_lifetime_value(load_order_fact(spark, data_dir))
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per state and month, quarter or year from stored sketches."""
    sketch_folder = create_table_folder(spark)
    write_buyer_sketches(load_order_fact(spark, data_dir), sketch_folder)
    return read_customer_reach(sketch_folder)
