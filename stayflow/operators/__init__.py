"""DataFrame -> DataFrame operators of the length-of-stay pipeline."""
