"""Structured Streaming jobs over the reading feed, CSV deliveries and forecast requests.

Each job processes all available files, stops, and returns its cumulative result. When rerun with
the same ``output_dir``, after a failure or once more data has arrived, it resumes from its
checkpoint with exactly-once semantics.
"""
