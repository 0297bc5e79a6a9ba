"""Descriptive analyses of flower prices by product, market, weather and event."""
