"""Maintenance jobs for a landing folder.

Each job reads from the ``landing_root`` folder if provided, and otherwise from the ``landed_files`` table.
"""
