"""Keys and default thresholds shared by all jobs."""

# Natural keys. An entry is one driver in one race.
RACE_KEY = ["season", "round"]
ENTRY_KEY = [*RACE_KEY, "driver_id"]
RACE_LAP_KEY = [*RACE_KEY, "lap"]
SESSION_KEY = [*RACE_KEY, "session_code"]
TIMING_CODE_KEY = [*RACE_KEY, "timing_code"]

# Surrogate keys that identify an entry in the star schema.
ENTRY_SURROGATE_KEYS = ["race_key", "driver_key"]

# Filter for race sessions in the timing feed, and the first season that the feed covers.
IN_RACE_SESSION = "session_code = 'R'"
FIRST_TIMING_SEASON = 2018

# Pit stops longer than this are treated as repairs or stoppages spent in the pit lane rather than tyre changes.
STOP_LIMIT_SECONDS = 60

# A lap counts as a race-wide stoppage if its median time across drivers exceeds the race median by this factor.
STOPPAGE_RATIO = 2

# Pace computed from fewer laps than this is flagged as a reduced sample.
MIN_SAMPLE_LAPS = 20
