"""Incremental loaders built on Structured Streaming: the Silver transaction stream
and the snapshot upserts."""
