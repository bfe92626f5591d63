"""Spark-native analytics for house-for-sale listings.

The package turns stored listing pages and scraped listing records into a
clean, typed listings table, computes market statistics over it, prepares
model features, trains and evaluates price models with ``pyspark.ml`` and
scores price-estimate requests in batch or as a stream.

Layout:

* ``functions``  column expressions (parsing of price, size, location, rooms,
  dates and tags; HTML helpers run inside Arrow-batched UDFs)
* ``sources``    readers and writers (Parquet tables, CSV, JSON Lines, models)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs and the named queries built from the operators
* ``streaming``  incremental cleaning and streaming request scoring
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
