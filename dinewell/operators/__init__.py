"""Reusable DataFrame operators: joins, manifests, partition writes, profiles."""
