"""Spark ML pipelines: the water-use regression tree and the income classifier."""
