"""Forecasting and ML models on the sales fact table, fitted with Spark aggregates or MLlib."""
