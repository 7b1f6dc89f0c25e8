"""Structured Streaming versions of the hourly jobs.

Every stream reads newly landed files with a declared schema, keeps a
checkpoint in the shared folder (so a restart resumes without loss or
duplicates), bounds late data with an event-time watermark and writes
through foreachBatch sinks that are idempotent per batch id.
"""
