"""stayflow: length-of-stay analytics for hospital admission records on Apache Spark.

The package turns raw admission-register exports into one clean, labelled row per
visit, reports ward load per month, splits visits by patient, rebalances the rare
long-stay class, trains and evaluates tree ensembles, explains them and scores new
records in batches or as a stream. Everything is a DataFrame operator or a Spark
job; see README.md for the map of modules.
"""

__all__ = ["config"]
