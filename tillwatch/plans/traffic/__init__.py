"""Web traffic analytics: top URLs, top IP addresses and site navigation."""
