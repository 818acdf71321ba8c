"""Readers and writers for tables, CSV uploads, label files, small documents and relational databases."""
