"""Batch jobs that take storage locations, compose operators and write the results."""
