"""Structured Streaming versions of the jobs that must keep up as rows arrive.

Every job reads a folder that files land in, keeps its progress in a checkpoint folder,
and can be stopped and started again without losing or repeating rows. No watermark is
set: late rows (old purchase times) are never dropped.
"""
