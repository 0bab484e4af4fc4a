"""Statistical models that explain and predict delays."""
