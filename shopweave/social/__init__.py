"""Iterative algorithms on the friendship graph."""
