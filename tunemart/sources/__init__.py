"""Readers and writers for input tables, directory trees, delimited text, the warehouse and the catalog."""
