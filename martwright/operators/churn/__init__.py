"""Churn feature engineering, gradient-boosted tree models, evaluation and explainability."""
