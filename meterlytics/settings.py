"""Default names and parameters shared by the operators.

Every operator takes these as keyword arguments; the values here are the
defaults of the household-meter data model.
"""

# Reading key: a reading is one meter's value at one date text and time text.
READING_KEY = ("meter_id", "date_str", "time_str")

# Target column and the other measures, in the order used to pick a survivor
# among rows that share a reading key.
TARGET = "active_power"
MEASURES = ("active_power", "reactive_power", "voltage", "intensity")

# Columns the raw readings must carry before cleaning starts.
REQUIRED_COLUMNS = ("date_str", "time_str", "active_power")

# Text that marks a missing reading in the exports.
SENTINEL = "?"

# Date and time texts are read strictly in this form (Spark datetime pattern
# notation); see functions.parsing.parse_reading_time.
TIMESTAMP_FORMAT = "d/M/yyyy HH:mm:ss"

# Peak hours of the day, inclusive ranges.
PEAK_HOURS = ((7, 10), (18, 22))

# Meteorological seasons by month; months not listed fall in the last season.
SEASONS = (("Winter", (12, 1, 2)), ("Spring", (3, 4, 5)), ("Summer", (6, 7, 8)))
OTHER_SEASON = "Fall"

# Day labels for day_of_week 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# Month labels for month 1 to 12.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Labels for is_peak 0 and 1.
PERIOD_NAMES = ("Off-Peak", "Peak")

# Model features, in the order the model assembles them.
FEATURES = ("hour", "day_of_week", "month", "year", "is_peak")

# Model settings: 80/20 split with seed 42, 100 iterations, regParam 0.1,
# elasticNetParam 0.5.
TRAIN_FRACTION = 0.8
SEED = 42
MAX_ITER = 100
REG_PARAM = 0.1
ELASTIC_NET = 0.5

# Calendar feature columns derived from the reading time, in table order.
CALENDAR_COLUMNS = ("hour", "day_of_week", "month", "year", "day_of_month", "is_peak", "season")

# Featured table columns, in order.
FEATURED_COLUMNS = (
    "meter_id", "date_str", "time_str",
    "active_power", "reactive_power", "voltage", "intensity",
    "ts", "hour", "day_of_week", "month", "year", "day_of_month", "is_peak", "season",
)
