"""Structured Streaming versions of the jobs, reading from file sources.

Streams have no watermark by default, because captures can arrive days late and must still be processed. Writes
are keyed by batch ID, so replaying a micro-batch after a restart is idempotent.
"""
