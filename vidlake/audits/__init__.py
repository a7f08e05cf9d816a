"""Ingestion audits for failed requests, schema drift, duplicates, and late or missing data."""
