"""Structured Streaming jobs.

Each job stores its checkpoint alongside its output and resumes from it without losing or duplicating
rows. With ``every=None`` it processes the available data and stops; with a trigger interval such as
``"10 seconds"`` it keeps running.
"""
