"""Structured Streaming jobs that incrementally update tables as new answer files arrive.

Answers can arrive months late and must still be counted, so no job uses a watermark.
"""
