"""Structured Streaming jobs that incrementally update tables and alerts from claims and hits.

Claims can arrive up to a year after treatment and none may be dropped, so no job sets a watermark.
Each job takes a streaming DataFrame and an ``output`` directory, which also holds its checkpoint.
A job restarted on the same directory resumes without losing or duplicating rows.
"""
