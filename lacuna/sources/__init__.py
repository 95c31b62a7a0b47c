"""Readers, writers and shared storage for job checkpoints and state."""
