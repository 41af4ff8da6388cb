"""Batch jobs that read input folders and keep output tables and reports up to date."""
