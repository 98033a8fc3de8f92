"""Business reports and the two explorers. Each takes a stored or virtual `StarSchema` and is evaluated lazily."""
