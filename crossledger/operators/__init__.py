"""DataFrame transformations that are independent of indicator codes, file names and job parameters."""
