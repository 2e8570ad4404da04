"""Tables that are updated incrementally by merging in new data instead of being rebuilt."""
