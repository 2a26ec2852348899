"""Shopper behavior analytics: views, cart additions, favorites and purchases."""
