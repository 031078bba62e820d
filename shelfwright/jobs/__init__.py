"""Batch jobs that read and process their inputs and write the results to the given paths."""
