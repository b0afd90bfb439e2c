"""Table operators over the message and status feeds."""
