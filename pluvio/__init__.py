"""pluvio: Spark-native weather-observation and flood-risk analytics.

Readings from any number of weather stations are landed as raw text, typed
and de-duplicated, labelled against known flood periods, summarised into
rainfall reports, turned into model features, used to train and evaluate
Spark MLlib classifiers, and finally converted into district-level risk
scores.  Every operator is a function from DataFrame to DataFrame; the jobs
in :mod:`pluvio.plans` wire them to a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
