"""Whole jobs: the steps of a scheduled run and one entry point per published query."""
