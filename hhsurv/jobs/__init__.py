"""Runnable jobs: each takes a session and the folder holding the survey tables.

Every job reads the Parquet tables named `persons`, `dwellings` or
`survey_lines` from that folder and returns a DataFrame.
"""
