"""tessera: relational data work on Spark DataFrames.

Operators are plain functions that take and return DataFrames or Columns and
are built from Spark SQL built-ins so that Catalyst can prune, push down and
plan them.  ``tessera.plans`` binds the operators to the shop, registry,
event and ledger tables; ``tessera.streaming`` holds the continuous event jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
