"""Structured Streaming versions of the jobs: the same operators over a vote stream.

All queries read files with declared schemas, keep their progress in a
checkpoint location, and write either through an exactly-once file sink or
through ``foreachBatch`` writes keyed by batch id, so a restarted query
resumes without losing or repeating rows.
"""
