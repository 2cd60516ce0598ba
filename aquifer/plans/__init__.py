"""End-to-end jobs. Each takes a Spark session and the folder of input tables,
reads what it needs, does its work on Spark and returns its result frame.
Artefacts (datasets, models, keyed tables, checkpoints) go to the shared
working folder named by ``spark.checkpoint.dir``."""
