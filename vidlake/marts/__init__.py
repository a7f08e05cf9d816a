"""Data marts for analysts and dashboards.

Each mart takes raw lake or warehouse rows and handles its own deduplication. All dates are in UTC,
and results never depend on a row's load date.
"""
