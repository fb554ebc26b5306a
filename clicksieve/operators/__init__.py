"""Storage-independent DataFrame transformations for click data."""
