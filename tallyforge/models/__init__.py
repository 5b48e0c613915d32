"""Model training and evaluation, using Spark ML where available and DataFrame aggregations and joins otherwise."""
