"""Key columns shared across tables."""

STATION_DAY_KEY = ["station_id", "obs_date"]
STATION_ELEMENT_KEY = ["station_id", "element"]
READING_KEY = ["station_id", "obs_date", "element"]
