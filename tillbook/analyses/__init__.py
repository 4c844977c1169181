"""Business analyses built on the marts or on cleaned invoice lines."""
