"""Continuous jobs over a landing folder that receives trip files.

Files arrive as Parquet under ``<landing>/source_file=<name>/`` (so each row
knows its file). Every job keeps its progress in a checkpoint folder and
writes through a sink that is exactly-once across restarts: the Parquet file
sink's own commit log, or a per-batch overwrite keyed by the batch id.
"""
