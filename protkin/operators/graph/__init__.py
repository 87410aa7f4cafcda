"""Operators on a protein graph stored as a node table and a table of directed, weighted edges."""
