"""Streams: line and topic sources, checkpointed sinks, and running counts and decisions."""
