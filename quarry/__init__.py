"""quarry: batch analytics for web, advertising, taxi, user-activity and flight data on Spark.

Every job is a function from DataFrames (or a data folder) to a DataFrame, written with the
DataFrame API so Catalyst can prune, push down and plan the shuffles. Jobs that must leave
results behind write them through :class:`quarry.sources.store.Store`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
