"""Structured Streaming detectors and monitors that can resume from checkpoints."""
