"""History-tracking patterns applied to retail orders and an event log."""
