"""DataFrame operators shared by the panel jobs."""
