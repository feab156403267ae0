"""sources of the property-market statistics library."""
