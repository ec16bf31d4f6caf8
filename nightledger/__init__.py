"""nightledger: a history-keeping card-fraud warehouse built from Spark DataFrame jobs.

The library turns nightly full reads of source tables into versioned (SCD2) history,
loads daily transaction, blacklist and terminal feeds, joins each transaction to the
records in force when it happened and produces a cumulative daily fraud report.
Every job is a function from DataFrames to DataFrames; reads and writes sit at the edges.
"""

from nightledger.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
