"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each job stores its checkpoint and tables in one output folder. When restarted on that folder, it
resumes from the checkpoint without losing or duplicating rows. Rows can arrive days late and must
all be processed, so no job sets a watermark.
"""
