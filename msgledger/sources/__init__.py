"""Readers and writers: input tables, CSV and JSON formats, and stored state."""
