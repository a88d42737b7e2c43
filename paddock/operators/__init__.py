"""Reusable DataFrame operators with no racing knowledge: lookups, snapshots,
exact medians and connected components."""
