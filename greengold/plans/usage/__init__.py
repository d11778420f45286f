"""Usage analytics for requests made through the browser extension."""
