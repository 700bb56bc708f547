"""Reports and jobs.

Each report is a function from DataFrames to a DataFrame; a ``run_<name>``
function next to it reads the tables under a root folder and calls it.
"""
