"""Analytics for metrics that cannot be computed by simply rolling up the cubes."""
