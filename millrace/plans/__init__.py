"""Scheduled jobs that load, clean and monitor the tables."""
