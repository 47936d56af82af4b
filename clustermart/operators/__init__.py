"""DataFrame operators of the clustering jobs."""
