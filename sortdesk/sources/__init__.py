"""Readers and writers for tables, export files, run histories and the model store."""
