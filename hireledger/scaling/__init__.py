"""Utilities for running jobs reliably on a cluster: checkpoints, skew-resistant joins and write metrics."""
