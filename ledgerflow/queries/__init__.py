"""Built-in queries: functions that take a Spark session and a folder of source tables.

Queries that need persisted tables build them in a scratch warehouse, so the source folder is never
modified. Each ``*_sql`` module implements the queries of its sibling module in DuckDB SQL, which
the tests use as a reference.
"""
