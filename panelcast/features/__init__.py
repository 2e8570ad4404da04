"""Feature groups for the demand model, and the feature table that joins them."""
