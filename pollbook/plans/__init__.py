"""Predefined queries over a data folder, with one package per domain.

Each query takes a Spark session and the folder path. Queries that write tables use a new workspace under
``spark.checkpoint.dir`` and never modify their inputs. Each package also contains ``.sql`` files with equivalent
DuckDB queries; the tests compare the results of the two implementations.
"""
