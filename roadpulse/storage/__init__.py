"""Output storage: alert files, keyed tables and the shared scratch directory."""
