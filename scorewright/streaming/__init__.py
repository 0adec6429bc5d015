"""Structured Streaming jobs that incrementally process a table's new files.

Each call processes the available files, then publishes and returns the result. The next call with
the same ``output_dir`` resumes from its checkpoint with exactly-once semantics, even after a crash.
No watermarks are used, so late data is never dropped.
"""
