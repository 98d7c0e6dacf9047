"""Shared names, feed specs and defaults of the sensor data model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """One sensor topic: its name and the JSON fields its messages carry."""

    topic: str
    fields: tuple[tuple[str, str], ...]

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(n for n, t in self.fields if t != "string")

    def schema(self) -> T.StructType:
        """A Spark schema for the feed (needs an active session).

        Any Spark DDL type name is accepted; an unknown one raises rather than
        silently dropping the field.
        """
        return T.DataType.fromDDL(", ".join(f"`{n}` {t}" for n, t in self.fields))


# The four sensor feeds and their message fields, in message order.
MOISTURE = FeedSpec(
    "moisturemate",
    (("timestamp", "string"), ("room_id", "string"), ("humidity", "double"), ("humidity_ratio", "double")),
)
CARBON = FeedSpec("carbonsense", (("timestamp", "string"), ("room_id", "string"), ("co2", "double")))
LIGHT = FeedSpec("luxmeter", (("room_id", "string"), ("timestamp", "string"), ("light_level", "double")))
THERMO = FeedSpec("smartthermo", (("timestamp", "string"), ("room_id", "string"), ("temperature", "double")))

FEEDS: tuple[FeedSpec, ...] = (MOISTURE, CARBON, LIGHT, THERMO)

# The five measures of a merged reading, in storage order.
MEASURES = ("humidity", "humidity_ratio", "co2", "light_level", "temperature")
# Columns of the readings table, in storage order.
READING_COLUMNS = ("timestamp", "room_id") + MEASURES
JOIN_KEYS = ("timestamp", "room_id")

# Storage type of a measure in the readings table.
MEASURE_PRECISION = 10
MEASURE_SCALE = 6
MEASURE_TYPE = f"decimal({MEASURE_PRECISION},{MEASURE_SCALE})"

READINGS_DDL = (
    "timestamp string, room_id string, humidity decimal(10,6), humidity_ratio decimal(10,6), "
    "co2 decimal(10,6), light_level decimal(10,6), temperature decimal(10,6)"
)

# Shapes of reading-time texts: on the wire and at rest.
WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
STORED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Training features of the occupancy model, in training-file order.
FEATURES = ("temperature", "humidity", "light", "co2", "humidity_ratio")
LABEL = "occupancy"
# Reading column that serves each training feature.
SERVING_FEATURES = {
    "temperature": "temperature",
    "humidity": "humidity",
    "light": "light_level",
    "co2": "co2",
    "humidity_ratio": "humidity_ratio",
}

# Ward names of the four home-style rooms, used when no room registry is given.
DEFAULT_WARD_NAMES = {
    "living_room": "Cardiology",
    "kitchen": "Pediatrics",
    "bathroom": "Private Ward",
    "bedroom": "CCU",
}

# Status names shown for the two occupancy classes.
OCCUPANCY_LABELS = {0: "Not Occupied", 1: "Occupied"}

# Number of recent readings a light meter keeps and serves.
HISTORY_LENGTH = 15

# Seeded hash split: a row is held out for testing when the first 8 hex digits
# of md5('<seed>|<key>') sort below this threshold (about 10% of the space).
SPLIT_SEED = 42
TEST_THRESHOLD = "1999999a"
