"""End-to-end jobs: each reads a folder of source exports and returns a DataFrame."""
