"""claimflow: headline fact-checking and news-topic analytics on Apache Spark.

The package turns raw broker messages, fact-check search replies, search-index
exports and bulk NDJSON files into rating tables, topic tables, search results
and report tables.  Every job is a DataFrame plan; see README.md for the map.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
