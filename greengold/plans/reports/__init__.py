"""Open-access reports by journal, publisher and repository."""
