"""Readers and writers: table scans, declared input schemas, archives and snapshots."""
