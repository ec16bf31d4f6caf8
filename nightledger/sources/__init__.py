"""Readers of the warehouse inputs: the arrival-folder listing, the daily feeds and the
nightly full reads (pulls) of the source tables."""
