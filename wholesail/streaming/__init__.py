"""Incremental landing of raw files into append-only tables."""
