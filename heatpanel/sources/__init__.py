"""Readers and decoders for the raw feeds: API pages, HTML pages, workbooks."""
