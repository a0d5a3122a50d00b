"""Streaming queries that run the operators, maintain stored tables and resume from checkpoints."""
