"""Incremental impression-log analytics on Spark.

Reads gzip JSON impression logs from a landing folder, archives them as cleaned
Parquet, standardises Vietnamese tone marks in search terms, rolls impressions
up per day and six dimensions, and merges the rollup into a serving table
without double counting on replay, as a batch job or a Structured Streaming job.
"""

__version__ = "0.1.0"
