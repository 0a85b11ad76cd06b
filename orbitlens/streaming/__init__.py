"""Structured Streaming jobs: checkpointed, restartable, with idempotent epoch outputs."""
