"""halyard: Spark-native analytics for flight delays, currency bars, review text,
recommendations and price models.

Every public function takes and returns Spark DataFrames (or Columns), so the work
is planned by Catalyst and runs on the cluster; the driver only ever holds fitted
model parameters and small result tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
