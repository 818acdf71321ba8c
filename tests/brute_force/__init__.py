"""Brute-force reference implementations of the jobs in plain Python. They share no code with the library.

Each class reads the tables in one directory and has one method per job, which returns the expected rows as tuples.
"""
