"""Structured Streaming and incremental versions of the reports.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently under its batch id, so a restarted query resumes
where it stopped and a replayed batch overwrites its own output.
"""
