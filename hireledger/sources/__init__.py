"""Readers and writers for landing folders, warehouse tables, side files, backups and JSON reports."""
