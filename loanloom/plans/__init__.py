"""Batch jobs. Each reads input directories, applies operators and writes outputs, so it can be rerun independently."""
