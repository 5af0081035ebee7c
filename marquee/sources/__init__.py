"""Scans, schemas and sinks: Parquet and CSV inputs, typed table registration
and table writes that survive reruns."""
