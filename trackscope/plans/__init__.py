"""Jobs: read the raw tables from a folder and compose operators into answers."""
