"""Revenue, churn and profitability analytics for online marketplaces, on Apache Spark."""

__version__ = "0.1.0"
