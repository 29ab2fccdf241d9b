"""Plans for the shop and app event log, which is the largest table."""
