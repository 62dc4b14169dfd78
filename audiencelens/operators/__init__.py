"""Analyses as lazy DataFrame-to-DataFrame functions.

Each module also holds, as plain SQL constants, an independent statement of
what its queries return, written for DuckDB over the raw tables; the tests
compare the Spark result with it.
"""
