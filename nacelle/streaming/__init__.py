"""Structured Streaming jobs over the turbine feed, with checkpointed recovery."""
