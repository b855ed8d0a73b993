"""Readers and writers: raw tables with declared schemas, exports, rates and snapshots."""
