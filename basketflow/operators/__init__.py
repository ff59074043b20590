"""DataFrame -> DataFrame steps of the transform, the checks and the load."""
