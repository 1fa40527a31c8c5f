"""Structured Streaming versions of the load and report jobs.

None of the streams use a watermark, because hires can arrive months late and must still be counted.
"""
