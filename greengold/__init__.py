"""Spark jobs that load, publish and analyse the open-access status of scholarly articles."""
