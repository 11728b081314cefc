"""DataFrame -> DataFrame operators of the data mart."""
