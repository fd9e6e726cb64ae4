"""Landed-file readers and warehouse sinks."""
