"""Models trained on historical sends and shop events."""
