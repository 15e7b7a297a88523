"""DataFrame transformations. Publishing their output is handled by ``jobs``."""
