"""Structured Streaming jobs that monitor a folder and incrementally update stored tables.

Each job returns its `StreamingQuery`. With ``once=True``, it processes the available files and
stops. Restarting with the same checkpoint resumes where it left off. Each output folder is tied to
one checkpoint. Jobs that deduplicate rows accept ``remember``, an optional retention period for
previously seen IDs.
"""
