"""Readers for input tables and directories, and the table store that jobs write to."""
