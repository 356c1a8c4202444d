"""Spark ML models that predict missing fees and match labels."""
