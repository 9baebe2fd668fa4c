"""Structured Streaming jobs over the listing, label and column-file feeds.

Each job processes all available input, stores its tables and checkpoint under ``out_dir`` and
returns the current result. Rerunning with the same ``out_dir`` resumes from the checkpoint.
Data can arrive arbitrarily late, so there are no watermarks: late rows are always processed.
"""
