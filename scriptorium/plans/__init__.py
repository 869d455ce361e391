"""End-to-end jobs: each reads the catalogue tables of a folder and returns a DataFrame."""
