"""Gradient-boosted tree models with cross-fitting, ensembling and self-training."""
