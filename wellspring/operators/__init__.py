"""DataFrame operators of the cleaning job and its analyses."""
