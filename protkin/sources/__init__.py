"""Readers and writers: tables, delimited exports, search responses, flat files, job outputs."""
