"""Structured Streaming jobs: quotes and listing pages read as streams with declared schemas,
checkpointed progress, and sinks that survive restarts without losing or repeating input."""
