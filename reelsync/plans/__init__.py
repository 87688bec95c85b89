"""Batch jobs that compose operators with reads and writes, ordered so that they are safe to interrupt and rerun."""
