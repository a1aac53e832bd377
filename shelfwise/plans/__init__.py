"""Whole flows built from the operators, and table-folder entry points."""
