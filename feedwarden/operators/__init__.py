"""Feed-agnostic DataFrame transformations used to build the jobs."""
