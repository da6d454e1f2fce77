"""DataFrame -> DataFrame steps of the load."""
