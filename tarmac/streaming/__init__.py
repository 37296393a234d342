"""Streaming jobs over file streams and the exactly-once incremental load."""
