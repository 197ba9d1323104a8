"""Statistical models that help auditors find issues that rule-based checks miss."""
