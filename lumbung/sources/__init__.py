"""Readers and writers: source tables, landed batches, versioned tables, CSV and JDBC."""
