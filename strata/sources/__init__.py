"""Readers (scans) and writers (sinks)."""
