"""Jobs that modify tables and files: load, merge, back up, restore and publish."""
