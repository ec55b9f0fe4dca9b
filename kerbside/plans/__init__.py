"""Jobs: each reads the register and feeds below a folder, runs operators and
writes its outputs to a new folder below the shared scratch root.

Every job function takes ``(spark, base)`` where ``base`` is the folder that
holds the tables as ``<name>.parquet``, and returns the job's result as a
DataFrame.
"""
