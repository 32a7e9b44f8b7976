"""Structured Streaming jobs that ingest new files exactly once and resume from a checkpoint on restart."""
