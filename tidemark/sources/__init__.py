"""Readers and landing writers: input tables, message bodies, REST pages, raw files."""
