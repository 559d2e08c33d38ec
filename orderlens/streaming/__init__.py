"""Structured Streaming jobs that incrementally maintain tables from the feeds.

Corrections can arrive weeks late and must still be applied, so none of these jobs uses a watermark. Once a job
has caught up, its result matches what a batch job would compute from all rows received so far.
"""
