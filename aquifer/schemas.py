"""Declared schemas and column lists shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Weather features in the order the tree's feature vector uses.
FEATURES = ["DD", "FH", "T", "SQ", "P", "VV", "U"]

# Columns training needs: key, time, features and label.
TRAINING_COLUMNS = ["ID", "YYYYMMDD", "HH", *FEATURES, "Gallons"]

LABEL = "Gallons"

# Labelled hourly readings (the training file).
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("STN", T.IntegerType()),
        T.StructField("YYYYMMDD", T.TimestampType()),
        T.StructField("HH", T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("Gallons", T.DoubleType()),
    ]
)

# Cells of one raw station line, in file order.
RAW_CELLS = [
    "STN", "YYYYMMDD", "HH", "DD", "FH", "FF", "FX", "T", "T10", "TD", "SQ", "Q", "DR",
    "RH", "P", "VV", "N", "U", "WW", "IX", "M", "R", "S", "O", "Y",
]

# Raw station text: a line number, then every cell as untyped text.
RAW_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_CELLS]
)

# A topic of messages, with the columns of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Fields of one reading message, all sent as strings.
MESSAGE_FIELDS = ["ID", "YYYYMMDD", "HH", *FEATURES]

# Log of writes to the keyed prediction tables.
WRITE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("yyyymmdd", T.TimestampType()),
        T.StructField("hh", T.LongType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("gallons", T.FloatType()),
        T.StructField("prediction", T.FloatType()),
    ]
)

# Stored hold-out predictions, keyed by (yyyymmdd, id).
PREDICTION_COLUMNS = ["id", "yyyymmdd", "hh", "temperature", "gallons", "prediction"]
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("yyyymmdd", T.TimestampType()),
        T.StructField("hh", T.LongType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("gallons", T.FloatType()),
        T.StructField("prediction", T.FloatType()),
    ]
)

# Stored stream predictions: the same without the actual use.
STREAM_PREDICTION_COLUMNS = ["id", "yyyymmdd", "hh", "temperature", "prediction"]
STREAM_PREDICTION_SCHEMA = T.StructType(
    [f for f in PREDICTION_SCHEMA.fields if f.name != "gallons"]
)

PREDICTION_KEY = ["yyyymmdd", "id"]

# Hold-out error per run minute.
METRIC_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("rmse", T.FloatType())]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("rmse", T.FloatType()),
    ]
)

CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("workclass", T.StringType()),
        T.StructField("fnlwgt", T.LongType()),
        T.StructField("education", T.StringType()),
        T.StructField("education_num", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("capital_gain", T.LongType()),
        T.StructField("capital_loss", T.LongType()),
        T.StructField("hours_per_week", T.IntegerType()),
        T.StructField("native_country", T.StringType()),
        T.StructField("income", T.StringType()),
    ]
)

CENSUS_TEXT_COLUMNS = [
    "workclass", "education", "marital_status", "occupation", "relationship", "sex", "native_country",
]
CENSUS_NUMERIC_COLUMNS = [
    "age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week",
]
