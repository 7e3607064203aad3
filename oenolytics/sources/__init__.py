"""Readers and writers: sample tables, export lines, text, snapshot tables."""
