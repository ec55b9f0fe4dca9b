"""kerbside: batch and streaming analytics for a city parking register on Apache Spark.

The register (owners, cars, permits, streets, zone prices, officers, mobile
parking sessions and fines) and its raw request feeds are read as typed
DataFrames. Every rule of the register -- validation, pricing, fines,
payments, session replay, audits and reports -- is a set-at-a-time Spark
transformation over whole tables, so the same code serves one request or a
month of feeds.
"""

from kerbside.policy import Policy

__all__ = ["Policy"]
