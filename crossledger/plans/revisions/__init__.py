"""Jobs that update stored observations, mappings and accounts after their sources change."""
