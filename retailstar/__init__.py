"""retailstar: a Spark-native retail sales pipeline.

Landed order CSV records and JSON catalog documents go through three layers:

* bronze: typed order rows (bad rows quarantined) and an upserted document table,
* silver: the latest version of every order and product,
* gold: a sales fact with product, store, customer and date dimensions,

followed by key checks and revenue reports. Every step is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
the whole chain and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
