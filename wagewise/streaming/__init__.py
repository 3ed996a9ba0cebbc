"""Incremental jobs over landing streams, with checkpointed progress."""
