"""Utilities for splitting long computations into checkpointed, restartable stages."""
