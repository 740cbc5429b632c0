"""Models fitted to the job history: predictions, forecasts, profiles and runner speeds."""
