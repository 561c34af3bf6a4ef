"""sources of tributary."""
