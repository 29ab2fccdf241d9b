"""Structured Streaming jobs that ingest files from a landing directory.

Each call processes new files in micro-batches and returns the output table. Offsets and state are
checkpointed under ``<output_dir>/checkpoints``, so the next call resumes without losing or
duplicating rows, even after a crash.
"""
