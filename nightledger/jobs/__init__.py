"""Runnable jobs: each takes a SparkSession and the folder of the input tables and
returns a DataFrame. Parameters default to values derived from the data (such as the
last loaded day), so every job runs over whole tables without further input."""
