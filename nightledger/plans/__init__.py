"""Warehouse jobs: load scheduling, facts, histories, enrichment, fraud rules and reports."""
