"""Readers and writers: corpus tables, failure tables, extended XYZ, CSV and CIF sinks."""
