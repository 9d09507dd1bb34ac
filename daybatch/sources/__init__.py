"""Readers for the project tables, landed CSV lines and rate API responses."""
