"""Models trained on the event history. Each is saved, reloaded and evaluated on holdout data."""
