"""Incremental and streaming ingest of API pages into a current observation table."""
