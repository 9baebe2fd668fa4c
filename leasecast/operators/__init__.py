"""DataFrame transformations and model fitting, independent of the storage layout."""
