"""Structured Streaming jobs that incrementally update tables and counts as records arrive.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the
running query; the matching ``read_*`` function returns the current result at any time. Court
records can be corrected months later, so no job uses a watermark or drops late data. A job
restarted with the same output directory resumes from its checkpoint.
"""
