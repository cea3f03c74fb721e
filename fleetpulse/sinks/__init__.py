"""Atomic, repeatable table writes."""
