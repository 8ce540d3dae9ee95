"""End-to-end batch jobs: predict, diagnose, report, ingest, export and repair."""
