"""Keyed DataFrame operators: alignment, resampling, windows, scoring, models."""
