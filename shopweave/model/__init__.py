"""Cleaning rules and the relational, document and graph models of the cleaned data."""
