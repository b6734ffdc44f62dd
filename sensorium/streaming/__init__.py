"""Structured Streaming jobs: checkpointed, exactly-once landing and incrementally maintained reports."""
