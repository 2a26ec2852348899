"""The shop's jobs and reports, one package per domain.

In each package, ``queries`` runs the jobs on a directory of input tables, and ``sql`` defines the
equivalent DuckDB reference queries for the tests. The other modules contain the jobs themselves,
which take DataFrames or endpoints.
"""
