"""Structured Streaming jobs for the transaction feed, the score log and review verdicts."""
