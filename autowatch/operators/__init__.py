"""DataFrame -> DataFrame operators of the vehicle-safety jobs."""
