"""Load exports into validated, typed tables and apply later changes to those tables."""
