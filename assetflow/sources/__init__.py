"""Typed reads, request parsing and sinks."""
