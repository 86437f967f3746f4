"""DataFrame -> DataFrame operators of the people jobs."""
