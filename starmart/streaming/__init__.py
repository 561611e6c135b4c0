"""Structured Streaming jobs: continuous CSV ingest, fact ingest and running monthly totals."""
