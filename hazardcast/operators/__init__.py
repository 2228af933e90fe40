"""DataFrame transformations that work on any keyed event log."""
