"""Multi-step batch jobs that write their results to a folder and are safe to rerun."""
