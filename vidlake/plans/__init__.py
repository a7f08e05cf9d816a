"""Pipeline jobs: fetch, extract, load, promote, and lake and table maintenance."""
