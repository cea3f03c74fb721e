"""Readers for stored tables and raw ping files."""
