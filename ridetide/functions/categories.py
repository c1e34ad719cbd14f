"""SQL expressions that bucket raw wait time and weather columns into categories."""

VERY_LONG_WAIT = 60

# Inclusive upper bound in minutes for each wait category; longer waits are VERY_LONG.
WAIT_BANDS = {"SHORT": 15, "MODERATE": 30, "LONG": VERY_LONG_WAIT}

# Minimum weather code for each condition when there is no precipitation; lower codes are CLEAR.
CONDITION_BANDS = {"STORMY": 95, "DRIZZLE": 61, "CLOUDY": 3}

# Inclusive lower bound in degrees Fahrenheit for each temperature category; lower values are COOL.
TEMPERATURE_BANDS = {"VERY_HOT": 95, "HOT": 85, "WARM": 75, "MILD": 65}

WAIT_CATEGORIES = (*WAIT_BANDS, "VERY_LONG")


def _build_when_clauses(comparison: str, bands: dict[str, int]) -> str:
    return " ".join(
        f"WHEN {comparison} {bound} THEN '{name}'" for name, bound in bands.items()
    )


WAIT_CATEGORY = (
    "CASE WHEN standby_wait IS NULL THEN 'NO_DATA' "
    f"{_build_when_clauses('standby_wait <=', WAIT_BANDS)} ELSE 'VERY_LONG' END"
)

# Any precipitation maps to RAINY, taking precedence over STORMY. Nulls never match a threshold.
WEATHER_CONDITION = (
    "CASE WHEN precipitation_mm > 0 THEN 'RAINY' "
    f"{_build_when_clauses('weather_code >=', CONDITION_BANDS)} ELSE 'CLEAR' END"
)

TEMP_CATEGORY = (
    f"CASE {_build_when_clauses('temperature_f >=', TEMPERATURE_BANDS)} ELSE 'COOL' END"
)
