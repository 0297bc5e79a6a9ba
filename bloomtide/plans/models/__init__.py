"""Fitted models of flower prices and volumes."""
