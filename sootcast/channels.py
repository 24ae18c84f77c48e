"""Channel names of the hourly station table.

The station table has one column per measured channel, in this fixed order
(it matches the ``position`` column of the ingest rules table).
"""

# Canonical channels of the station table, in column order: black carbon
# (the target), ultrafine particle count, particulate matter, gases and weather.
STATION_CHANNELS = [
    "BC", "N", "PM1", "PM25", "PM10",
    "SO2", "NO", "NO2", "O3", "CO", "NOx",
    "T", "RH", "P", "Vmax",
]

# Value columns of the gas analyser and weather mast sheets, as exported.
GAS_SHEET_COLUMNS = ["SO2", "NO", "NO2", "O3", "CO", "NOx"]
METEO_SHEET_COLUMNS = ["TEMP", "HUM", "PRES", "Vmax"]
# Weather sheet columns that no job reads.
METEO_SPARE_COLUMNS = ["Vdir", "RAIN"]

# The model's default target and predictors (target first).
DEFAULT_TARGET = "BC"
DEFAULT_PREDICTORS = ["NO2", "O3", "N", "PM25", "T", "RH"]
DEFAULT_CHANNELS = [DEFAULT_TARGET] + DEFAULT_PREDICTORS


def check_channels(names):
    """Fail on any name that is not a station-table channel (names match exactly)."""
    unknown = [n for n in names if n not in STATION_CHANNELS]
    if unknown:
        raise ValueError(f"unknown channels {unknown}; expected names from {STATION_CHANNELS}")
    return list(names)
