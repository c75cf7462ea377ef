"""Structured Streaming runs of the jobs: same DataFrame functions, streaming I/O."""
