"""DataFrame-to-DataFrame operators. None runs an action, so each works on tables and streams."""
