"""Predefined queries over a folder of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries expressible in
plain SQL have a DuckDB reference query alongside them, and the tests compare the two results.
Queries that write files use a new folder under ``spark.checkpoint.dir``; call the jobs in
:mod:`sightmill.plans` and :mod:`sightmill.streaming` to choose the output location.
"""
