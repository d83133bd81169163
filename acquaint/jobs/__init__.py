"""Batch jobs that read their inputs, run operators and write results to an output directory."""
