"""End-to-end jobs: read the raw tables under a folder, run operators, write results."""
