"""Streaming jobs over incoming files. Each resumes after a restart without losing or duplicating rows."""
