"""Structured Streaming jobs over the request feeds.

Feeds are read as file streams with their declared schemas. Stateless jobs
use native stream-static joins; jobs whose rules need the arrival order or
a held-back decision keep versioned state tables written per micro-batch
from ``foreachBatch``, so a batch re-run after a failure rewrites only its
own outputs and the same input always gives the same final result.
"""
