"""Default parameters of the jobs.

They describe the operator the data comes from: the hub airport, the carriers
whose legs are in scope and the analysed period. Every job takes them as
arguments; these are only the defaults.
"""

import datetime as _dt

# Home airport (IATA) and the carriers whose legs are extracted.
HUB = "LHI"
CARRIERS = ("ZA", "ZB")
MAIN_CARRIER = "ZA"

# Analysed period, inclusive, on the head-station departure date.
START = _dt.date(2025, 1, 1)
END = _dt.date(2025, 12, 31)

# Instant at which airport validity intervals are tested.
AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Observation matching: look-back window and target offsets, in minutes.
MATCH_WINDOW_MIN = 60
MATCH_OFFSETS = (0, 30)

# Width of traffic bins, in seconds.
BIN_SECONDS = 900
