"""Readers and writers: stored tables, landed feed files, JDBC."""
