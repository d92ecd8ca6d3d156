"""Trip loading and analytics on Spark.

Loads CSV files of trips into a de-duplicated trips table, derives geohash
cells, time-of-day buckets and calendar weeks, answers similar-trip, weekly
average and region/datasource reports, and keeps a job ledger with a status
stream.  Every step is a DataFrame function; ``tripflow.queries`` runs them
over a folder of tables.
"""

__version__ = "0.1.0"
