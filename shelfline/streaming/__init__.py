"""Structured Streaming jobs: running extraction counts and continuous
page ingest, both checkpointed so that a restart neither loses nor repeats
work."""
