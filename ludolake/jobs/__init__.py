"""Batch jobs that read from one location and publish to another."""
