"""External registries: the open-access journal directory and the full-text archive."""
