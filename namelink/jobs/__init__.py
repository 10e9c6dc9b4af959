"""End-to-end jobs that chain operators and persist their results. Every job is safe to rerun after a failure."""
