"""Structured Streaming jobs that incrementally maintain tables to match a full rebuild.

No watermarks are used: late data is always accepted, and a conflict may retract an event of any
age. Each micro-batch is committed under its batch ID, so replaying it after a restart or failure
is idempotent.
"""
