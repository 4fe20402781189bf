"""Composed jobs: ingest, side feeds, composite score, tactical model, analytics."""
