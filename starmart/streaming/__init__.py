"""Structured Streaming jobs that incrementally update tables as files and messages arrive.

Each job checkpoints to its own folder and resumes from it without data loss or duplicates. No job sets a
watermark, because corrections in this domain can arrive months late and must still be applied.
"""
