"""Whole jobs: the monthly model graph, refresh runs, marts, backfill and views."""
