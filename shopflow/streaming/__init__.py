"""Structured Streaming loads: file streams upserted into keyed tables."""
