"""Schema, label rules and the three classification tasks for the crash register."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kerbstone.operators.labels import LabelRule
from kerbstone.operators.pruning import PruningRules
from kerbstone.plans.classification import METHODS, Task

# Attributes available at the crash scene.
SCENE_NUMERIC_COLUMNS = (
    "driver_age",
    "driver_experience_years",
    "veh_year_of_service",
    "number_of_involved_vehicles",
    "estimated_property_damage",
    "speed_limit",
    "easting",
    "northing",
)
SCENE_TEXT_COLUMNS = (
    "day_of_week",
    "driver_sex",
    "driver_education",
    "driver_relation",
    "vehicle_type",
    "vehicle_ownership",
    "vehicle_defect",
    "vehicle_movement",
    "road_type",
    "road_surface",
    "road_character",
    "junction_type",
    "weather_condition",
    "land_use",
    "collision_type",
    "crash_cause",
    "road_condition",
    "light_condition",
)
SCENE_COLUMNS = (*SCENE_NUMERIC_COLUMNS, *SCENE_TEXT_COLUMNS)

# Outcome columns, which are only known afterwards and are a source of target leakage.
CASUALTY_COUNTS = (
    "number_of_fatalities",
    "number_of_severe_injuries",
    "number_of_minor_injuries",
    "number_of_casualties",
)
INJURY_SEVERITIES = (
    "victim_1_injury_severity",
    "victim_2_injury_severity",
    "victim_3_injury_severity",
)

# Form fields that are never populated.
UNUSED_COLUMNS = (
    "region_name",
    "zone_name",
    "exiting_entering",
    "contributory_action",
    "driving_license",
)

_VICTIM_COLUMNS = tuple(
    f"victim_{number}_{attribute}"
    for number in (1, 2, 3)
    for attribute in ("age", "category", "injury_severity", "movement")
)
ATTRIBUTES = (
    *SCENE_COLUMNS,
    *CASUALTY_COUNTS,
    *_VICTIM_COLUMNS,
    "form_version",
    *UNUSED_COLUMNS,
    "remarks",
)
NUMERIC_ATTRIBUTES = (
    *SCENE_NUMERIC_COLUMNS,
    *CASUALTY_COUNTS,
    "victim_1_age",
    "victim_2_age",
    "victim_3_age",
    "form_version",
)
TEXT_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in NUMERIC_ATTRIBUTES)

# Schema of a crash record as submitted by offices: all register columns except ``row_id``.
CRASH_SCHEMA = StructType(
    [
        StructField("accident_id", LongType()),
        StructField("crash_date", DateType()),
        *(
            StructField(
                name, DoubleType() if name in NUMERIC_ATTRIBUTES else StringType()
            )
            for name in ("crash_time", "place", "accident_type", *ATTRIBUTES)
        ),
    ]
)

# Class order used by all probability arrays. PDO is "property damage only".
SEVERITIES = ("Fatal", "Minor", "PDO", "Serious")
SEVERE_CLASSES = ("Fatal", "Serious")

# Spelling variants of PDO from manual data entry.
_PDO_SPELLINGS = dict.fromkeys(
    ["property damage only", "Pdo", "P.D.O", "pdo", "POD"], "PDO"
)

# Normalizes the PDO variants and keeps any other label as its own class.
MERGED_LABEL = LabelRule("accident_type", "severity", _PDO_SPELLINGS)
# Normalizes the PDO variants and accepts only the four severity classes.
STANDARD_LABEL = LabelRule("accident_type", "severity", _PDO_SPELLINGS, SEVERITIES)
# Trims whitespace, matches case-sensitively and maps damage-only crashes to "Property_Damage".
STRICT_LABEL = LabelRule(
    "accident_type",
    "severity",
    {
        **dict.fromkeys(
            ["PDO", "P.D.O", "POD", "property damage only"], "Property_Damage"
        ),
        "Serious and Empty Ones": "Serious",
    },
    ("Fatal", "Minor", "Property_Damage", "Serious"),
    strip=True,
)

KEY_COLUMNS = ("row_id",)
_ORDINAL_PRUNING_RULES = PruningRules(
    listed=UNUSED_COLUMNS,
    tokens=("victim", "movement"),
    outcomes=(*CASUALTY_COUNTS, *INJURY_SEVERITIES),
    identity=("accident_id", "crash_date"),
)
_ONE_HOT_PRUNING_RULES = PruningRules(
    outcomes=CASUALTY_COUNTS,
    identity=("accident_id", "crash_date", "crash_time", "place"),
)

WEIGHTED_TASK = Task(
    METHODS["weighted"], KEY_COLUMNS, STANDARD_LABEL, _ORDINAL_PRUNING_RULES
)
PRE_OUTCOME_TASK = Task(
    METHODS["pre_outcome"], KEY_COLUMNS, STANDARD_LABEL, _ORDINAL_PRUNING_RULES
)
ONE_HOT_TASK = Task(
    METHODS["one_hot"], KEY_COLUMNS, STRICT_LABEL, _ONE_HOT_PRUNING_RULES
)
