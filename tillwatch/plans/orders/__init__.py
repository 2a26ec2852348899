"""Order payment tracking and timeout detection."""
