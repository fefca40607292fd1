"""Structured Streaming versions of scan counting, last-scan tracking, scan ingest and assignments.

Every stream reads table files as a file source, checkpoints its progress
under the session's output folder, and writes each micro-batch to a folder
named by its batch id, so a retried batch overwrites only its own output and
a restart neither loses nor repeats work.
"""
