"""aerolake: an air-quality measurement lake on Apache Spark.

The package lands daily folders of newline-delimited JSON readings in a
partitioned raw zone, reads them with a fixed or an inferred schema, builds
the PM2.5 and all-PM Parquet reports, publishes raw data and reports as Spark
SQL tables, and computes the averages, audits and time-series analytics that
a data team runs over the feed.  Every job is a Spark DataFrame plan; Python
runs only inside small vectorised helpers.
"""

__version__ = "0.1.0"
