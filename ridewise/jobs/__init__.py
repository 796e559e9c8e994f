"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the Parquet tables ``trips``, ``stations``,
``trip_archives`` and ``trip_scores``.
"""
