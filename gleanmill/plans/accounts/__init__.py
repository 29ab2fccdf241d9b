"""Customer accounts: the master table, its changes and its ownership groups."""
