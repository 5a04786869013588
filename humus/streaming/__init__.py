"""Structured Streaming forms of ingest, rollups, status, conditioning and the gate."""
