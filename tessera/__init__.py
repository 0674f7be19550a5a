"""tessera: Spark-native cleaning, feature, model and event jobs.

The library turns raw tables (meter readings, weather, building and home
listings, plant photos and their features, radio and game event logs) into
cleaned tables, model inputs, forecasts and evaluation reports. Every job is a
function from DataFrames to DataFrames built on Spark SQL, MLlib and
Structured Streaming, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
