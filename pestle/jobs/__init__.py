"""Jobs that refresh the persisted warehouse: source to bronze, bronze to silver, and silver to gold."""
