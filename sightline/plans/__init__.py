"""Predefined queries over the warehouse, each a function of ``(spark, warehouse)``.

They bind operators and jobs to the warehouse tables and to the settings in ``deployment``. Queries that run
a job write its output to a scratch directory. Each module has a companion ``_sql`` module with a reference
implementation in plain DuckDB SQL, written for clarity rather than speed; the tests compare their results.
"""
