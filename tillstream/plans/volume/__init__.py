"""Jobs that measure order volume and its trends."""
