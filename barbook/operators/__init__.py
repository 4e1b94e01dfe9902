"""DataFrame operators: roll-ups, report rules, quality checks, ordering,
look-back windows and the two price models."""
