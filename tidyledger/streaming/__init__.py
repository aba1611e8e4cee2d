"""Continuous ingest and load of export files with Structured Streaming."""
