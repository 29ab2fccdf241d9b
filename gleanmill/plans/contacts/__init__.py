"""Plans for manually entered contact cards, which have no account id."""
