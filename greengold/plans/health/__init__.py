"""Health metrics for scrapes, refreshes and work queues."""
