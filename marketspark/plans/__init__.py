"""Composite jobs: report tables, stores and the ingest and fetch routes."""
