"""The till feed: validation, quarantine, latest-amount winners and streams."""
