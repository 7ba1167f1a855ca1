"""Ready-to-run jobs and reports. Each takes a session and a folder of ``<table>.parquet`` and returns a DataFrame.

They do not require an existing warehouse. Any data they write goes to a new folder under ``spark.checkpoint.dir``.
Most have an independent DuckDB SQL reference implementation in ``sql/``, which the tests compare results against.
"""
