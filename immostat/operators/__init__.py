"""operators of the property-market statistics library."""
