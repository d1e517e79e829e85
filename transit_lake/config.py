"""Business parameters with their default values."""

import datetime as _dt

# Flat fare applied to every rider when estimating revenue (exact in binary floating point).
FARE = 6.25

# The service year the pipeline publishes.
SERVICE_YEAR = "2024"
SERVICE_YEAR_START = _dt.date(2024, 1, 1)
SERVICE_YEAR_END = _dt.date(2024, 12, 31)

# Namespaces of the lake, created before any layer is written.
NAMESPACES = ("raw", "bronze", "silver", "gold")
