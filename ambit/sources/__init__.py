"""Readers and writers for input tables, CSV files, databases, stored tables and scratch space."""
