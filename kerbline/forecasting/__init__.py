"""Speed models: features, training, evaluation, a model registry and forecasts."""
