"""tillcast: retail turnover analytics and top-down forecasting on Spark.

Every public function maps Spark DataFrames to Spark DataFrames.  Nothing is
collected to the driver: scalars such as the hold-out cut-off or the
rolling-year total are scalar subqueries that Spark evaluates once.
"""

__version__ = "0.1.0"
