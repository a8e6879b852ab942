"""DataFrame transformations designed to be chained with ``transform``."""
