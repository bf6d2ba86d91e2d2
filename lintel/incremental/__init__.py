"""Tables that are updated incrementally, one delivery of listings at a time."""
