"""Predefined plans that run the jobs and reports on an extract, each a function of ``(spark, data_dir)``.

Extracts (see ``hireledger.sources.extract``) are read-only. Plans that write data use a new workspace
under ``spark.checkpoint.dir`` and read their results back from it, so they are a safe way to dry-run
a job on real data.

Where a result can be expressed in SQL, ``<module>_sql`` provides a DuckDB reference query for the tests.
"""
