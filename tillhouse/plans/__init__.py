"""Full and incremental load jobs for the staging, calendar, dimension and fact tables.

Functions that take a ``Warehouse`` write to it and leave publishing to their caller, so that any
number of them can be combined into one release.
"""
