"""hydrotemp: daily stream-temperature assembly on Spark.

Heterogeneous water-temperature observations (portal grab samples, gauge daily
and instantaneous values, logger series, regional daily archives) become one
clean, de-duplicated, quality-flagged daily table, a site table, and a
site-to-river-reach crosswalk.  Every operator is a function from DataFrames to
a DataFrame built from Spark column expressions, windows and joins.
"""

__version__ = "0.1.0"
