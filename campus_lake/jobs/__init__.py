"""Runnable jobs: each takes a Spark session and the folder of raw tables, reads, transforms, writes to the
lake and returns its result as a DataFrame.

The lake root defaults to a folder under the session's `spark.checkpoint.dir` (shared storage on a
cluster); the processing time is taken once per run and stamped on every table the run writes.
"""
