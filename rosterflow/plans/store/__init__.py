"""Jobs that load, validate and repair the profile store."""
