"""Readers for bar tables and files, and writers for output folders and databases."""
