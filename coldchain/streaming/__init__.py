"""Structured Streaming ingestion of landed inventory chunk files."""
