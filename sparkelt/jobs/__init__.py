"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet
tables (``<folder>/<table>.parquet``), runs one pipeline or report, and
returns its result as a DataFrame. Jobs that store tables write them under
the shared working folder (see :mod:`sparkelt.session`).
"""
