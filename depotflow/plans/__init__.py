"""Composed reports and the jobs that run them over a snapshot folder."""
