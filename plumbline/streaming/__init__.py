"""Structured Streaming jobs, built from the same operators as the batch jobs.

No job uses a watermark, so late rows are never dropped and a far-future timestamp cannot close a
window. State is keyed by hour, date or label and so stays small. Every job resumes from the
checkpoint in its folder, and micro-batch processing is idempotent.
"""
