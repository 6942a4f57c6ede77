"""Readers and writers: declared-schema table scans, webhook decoding,
record export and import, and idempotent snapshot storage."""
