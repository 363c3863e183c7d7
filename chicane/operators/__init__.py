"""DataFrame transformations, from raw laps to ensemble rankings."""
