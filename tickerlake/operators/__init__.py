"""DataFrame operators over landed bars, company metadata and the history."""
