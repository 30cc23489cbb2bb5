"""Monthly forecasting for any number of time series in parallel."""
