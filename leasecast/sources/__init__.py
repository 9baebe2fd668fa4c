"""Readers and writers for tables, raw input files, examples, models and predictions."""
