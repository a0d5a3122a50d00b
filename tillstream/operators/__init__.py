"""Business logic as DataFrame transformations that do not read or write output tables."""
