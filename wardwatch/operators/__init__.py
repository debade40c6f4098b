"""Generic DataFrame operators with no request- or accident-specific logic."""
