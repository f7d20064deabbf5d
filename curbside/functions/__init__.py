"""Column functions: street, house, borough and geometry keys, geocoder query text."""
