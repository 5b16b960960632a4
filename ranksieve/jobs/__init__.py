"""Batch jobs that validate their arguments, run the operators and write the results."""
