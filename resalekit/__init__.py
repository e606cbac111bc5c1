"""resalekit: batch and streaming analytics for public-flat resale sales on Spark.

The package lands raw sales, types and cleans them, geocodes the streets, builds
monthly, trailing-window and quarterly price summaries, runs data-quality checks
and serves dashboard datasets. Every step is a DataFrame transformation planned by
Catalyst; nothing is collected to the driver.

Layout:
  functions/  column expressions (trimming, safe parsing, rounding, JSON reading)
  operators/  DataFrame -> DataFrame building blocks (staging, medians, joins, checks)
  sources/    readers and writers for the landed files and the tables
  plans/      jobs over a folder of tables: marts, analytics, loading, geocoding
  streaming/  Structured Streaming versions of the load, geocode and summary jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
