"""Whole jobs (studies and reports) composed from the operators."""
