"""Approximate aggregations and ML models: sketches, clustering and missing value imputation."""
