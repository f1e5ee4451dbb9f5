"""The jobs, by subject.

Each job is a function of the session, the folder of input tables and, where it has settings, a
``Run``. Beside it stands the function that does the work on DataFrames, for use on any other input.
"""
