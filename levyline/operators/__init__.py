"""Reports, checks and merges implemented as DataFrame transformations."""
