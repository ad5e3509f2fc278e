"""Warehouse jobs and reports.

Each takes a session and a source and returns a DataFrame. Jobs that write also take a ``Run``
identifying the target warehouse; without one, they write to a new warehouse in the shared folder.
"""
