"""DataFrame transformations. Each takes a DataFrame first, so they can be chained with ``DataFrame.transform``."""
