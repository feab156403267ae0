"""streaming of the property-market statistics library."""
