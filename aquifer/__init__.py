"""aquifer: demand forecasting from hourly weather readings on Apache Spark.

The package ingests raw station text and labelled hourly tables, trains and
scores a regression tree of water use, decodes reading messages in batch and
as a Structured Stream, keeps predictions in keyed tables with upserts, and
reports daily peaks. A second flow classifies census income with logistic
regression. Everything runs as Spark DataFrame, SQL and ML plans.
"""

__version__ = "0.1.0"
