"""functions of the property-market statistics library."""
