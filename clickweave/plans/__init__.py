"""Ready-made jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the landed tables as ``<name>.parquet``. Each job reads only
the tables and columns it needs. Many have a DuckDB statement beside them (``<job>.sql``)
that states the same result independently; the tests compare the two.
"""
