"""Daily price bars: cleaning, time splits, sliding examples, scaling and forecasts."""
