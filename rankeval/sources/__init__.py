"""Scans of run and judgment text, and writers of results."""
