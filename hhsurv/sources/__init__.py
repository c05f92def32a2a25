"""Readers for the survey tables and the raw delimited survey files."""
