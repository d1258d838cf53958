"""DataFrame operators: stacking, rollups, labels, selection, splits, trees, metrics."""
