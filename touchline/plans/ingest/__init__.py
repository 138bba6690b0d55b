"""Ingestion of pages fetched from the statistics site into the football tables."""
