"""Composed jobs: the cleaning chains, end-to-end ingest, replays and the
reports over the loaded history."""
