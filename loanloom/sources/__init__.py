"""Readers and writers for all tables shared between jobs."""
