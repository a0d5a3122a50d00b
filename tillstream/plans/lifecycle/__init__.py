"""Jobs that track order versions and change data capture (CDC) events."""
