"""Streaming jobs. Each takes a streaming DataFrame and an output directory, and returns the started query.

The checkpoint is stored in the output directory, so restarting a job with the same directory resumes it.
Watermarks are not used because rows can arrive many weeks late and must still be counted.
"""
