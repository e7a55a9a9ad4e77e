"""The shop's batch jobs and reports, one package per subject area.

In each package, the core modules take DataFrames and explicit paths, ``queries`` binds them to the
tables in a landing directory, and the ``.sql`` files define the expected results in plain SQL.
"""
