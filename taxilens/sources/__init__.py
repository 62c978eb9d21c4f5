"""Readers and writers: typed tables, raw CSV feeds, GeoJSON zones, text and CSV sinks."""
