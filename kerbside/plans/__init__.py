"""End-to-end jobs and reports, each a chain of DataFrame transformations."""
