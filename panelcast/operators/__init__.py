"""DataFrame operators for panel data: profiles, lookups, folds, scores and merges."""
