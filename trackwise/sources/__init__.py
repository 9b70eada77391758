"""Readers and writers at the edges: stored tables, fetched page files,
JSON Lines landing files, and the sinks the jobs write to."""
