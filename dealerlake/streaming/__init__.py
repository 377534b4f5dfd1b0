"""Structured Streaming loads kept as folded partial state, restartable from their checkpoints."""
