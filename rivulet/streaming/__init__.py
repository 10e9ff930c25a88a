"""Checkpointed streaming jobs, stateful processors and checkpoint readers."""
