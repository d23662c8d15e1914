"""Readers and writers. Every location is a path or URI that the caller passes in."""
