"""Continuous ingest of transaction files and the rules over the ingested rows."""
