"""The fraud model and the algorithms that train or adjust it."""
