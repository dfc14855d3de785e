"""DataFrame -> DataFrame operators of the registration pipeline."""
