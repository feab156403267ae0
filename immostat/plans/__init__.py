"""plans of the property-market statistics library."""
