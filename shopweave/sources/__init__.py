"""Readers for raw exports, and readers and writers for stored tables."""
