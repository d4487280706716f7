"""Incrementally update stored tables from the order and customer change data capture (CDC) feeds."""

# Sort columns that determine the latest message for a key (last write wins).
MESSAGE_ORDER = ("changed_at", "update_id")
