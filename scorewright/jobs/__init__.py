"""End-to-end jobs that train and evaluate a model from raw text lines.

Each module can be run as ``python -m scorewright.jobs.NAME``. Its ``train`` accepts any DataFrame
of lines, and the function named after the job applies it to a data directory.
"""
