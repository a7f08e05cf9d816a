"""DataFrame operators that are independent of files and tables.

Each assumes that keys may be heavily skewed, and documents how it handles the skew.
"""
