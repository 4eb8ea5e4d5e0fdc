"""tessera: data-quality ETL, star-schema loading, music and shop analytics,
entity resolution and many-series forecasting as composable Spark DataFrame jobs.

Every public function takes and returns DataFrames or Columns, so Catalyst plans
the whole job and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
