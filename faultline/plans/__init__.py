"""End-to-end jobs: read, transform, validate and write."""
