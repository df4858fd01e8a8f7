"""Batch jobs that build, load, maintain and report on the star schema."""
