"""Batch jobs that chain operators and write their outputs to a caller-supplied directory."""
