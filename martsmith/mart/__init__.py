"""Jobs that build the mart's dimension and fact tables."""
