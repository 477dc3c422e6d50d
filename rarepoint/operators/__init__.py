"""DataFrame operators for outliers, k-center clustering and frequent items."""
