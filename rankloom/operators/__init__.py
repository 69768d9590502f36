"""DataFrame operators for ranking, fusing and evaluating recommendation lists."""
