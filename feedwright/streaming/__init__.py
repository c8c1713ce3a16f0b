"""Checkpointed streaming jobs and their sinks."""
