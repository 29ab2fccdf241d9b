"""Payment feeds: raw CSV, JSON and XML messages from several senders."""
