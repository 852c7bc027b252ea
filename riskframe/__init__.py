"""riskframe: point-in-time risk modelling and monitoring of yes/no outcomes on Spark.

The library turns time-stamped warehouse tables into leakage-safe training rows,
fits and calibrates classifiers on temporal splits, chooses cost-based thresholds,
attaches conformal label sets, explains scores and monitors drift, in batch and as
Structured Streaming jobs.  Every operator is a DataFrame -> DataFrame function or a
``pyspark.ml`` stage; nothing is collected to the driver beyond small, bounded
fitted state (medians, a vocabulary, a handful of thresholds).
"""

__version__ = "0.1.0"
