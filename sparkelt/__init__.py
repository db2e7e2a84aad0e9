"""Batch and streaming ELT on Spark: land files, clean and validate records,
build order marts and weather snapshots, and check the results.

Every public function takes and returns Spark DataFrames (or Columns), so a
pipeline is one logical plan that Catalyst optimizes as a whole.
"""

__version__ = "0.1.0"
