"""Readers and writers: raw tables, price documents, catalog flattening, landing and sinks."""
