"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive months late and must not be dropped, so no job sets a watermark. Each job stores its tables and
checkpoint under one root, processes all available data, and resumes from the checkpoint on the next run.
"""
