"""Column names of the feature tables, grouped by source and listed in schema order."""

LABEL = "delta"

DEFECT_SIZE_COLUMNS = ("defect_H", "defect_L", "defect_W")
DEFECT_STRING_COLUMNS = ("defectKind", "defectType", "geometryDefect")
READING_COLUMNS = (LABEL, *DEFECT_SIZE_COLUMNS, "repair", *DEFECT_STRING_COLUMNS)
MEASUREMENT_COLUMNS = (
    "id",
    "element_id",
    "activity_id",
    "created_at",
    *READING_COLUMNS,
)

ELEMENT_STRING_COLUMNS = (
    "r_part",
    "r_subpart",
    "controlType",
    "weldFinish",
    "weldMethod",
    "weldType",
)
ELEMENT_COLUMNS = ("tank_id", "tag", *ELEMENT_STRING_COLUMNS)

TANK_STRING_COLUMNS = (
    "tankType",
    "tankFluid",
    "fluidCorr",
    "steelGradeWall",
    "baseType",
    "roof_type",
)
TANK_DESIGN_COLUMNS = (
    "diameter",
    "yearStart",
    "beltQuantity",
    *TANK_STRING_COLUMNS,
    "maxWallT",
    "minWallT",
)
TANK_LOAD_COLUMNS = (
    "load_h_max",
    "load_h_min",
    "load_amplitude",
    "load_cycles_total",
    "load_blocks_count",
)
TANK_SOIL_COLUMNS = (
    "soil_layers_count",
    "soil_min_temp",
    "soil_avg_temp",
    "soil_has_peat",
    "soil_has_salted",
)
TANK_LIMIT_COLUMNS = (
    "rejDintK",
    "rejFound",
    "rejWallDev",
    "min_delta_wall_avg",
    "min_delta_wall_min",
    "min_delta_bottom",
    "rejIncreaseDevK",
)
TANK_COLUMNS = (
    *TANK_DESIGN_COLUMNS,
    *TANK_LOAD_COLUMNS,
    *TANK_SOIL_COLUMNS,
    *TANK_LIMIT_COLUMNS,
)

ACTIVITY_STRING_COLUMNS = ("activity_description", "activityType", "act_subtype")
ACTIVITY_COLUMNS = ("tank_id_activity", *ACTIVITY_STRING_COLUMNS)

CALENDAR_FEATURES = (
    "measurement_year",
    "measurement_month",
    "measurement_quarter",
    "days_since_epoch",
)
WEAR_FEATURES = ("prev_delta", "days_since_prev_measurement", "corrosion_rate")
DEFECT_FEATURES = ("has_defect", "defect_volume")
ELEMENT_STATISTICS = (
    "delta_mean_elem",
    "delta_std_elem",
    "delta_min_elem",
    "delta_max_elem",
    "measurement_count",
    "first_measurement_year",
    "last_measurement_year",
    "element_lifetime",
)

# Columns of the processed table.
FULL_TABLE_COLUMNS = (
    "element_id",
    *READING_COLUMNS,
    *ELEMENT_COLUMNS,
    *TANK_COLUMNS,
    *ACTIVITY_COLUMNS,
    *CALENDAR_FEATURES,
    "tank_age",
    *WEAR_FEATURES,
    *DEFECT_FEATURES,
    *ELEMENT_STATISTICS,
)

# Columns of the model training table.
POINT_IN_TIME_COLUMNS = ("id", *FULL_TABLE_COLUMNS)

# Jobs return the processed table without the secondary tank attributes.
_MAIN_TANK_COLUMNS = (
    "diameter",
    "yearStart",
    "tankType",
    "load_amplitude",
    "soil_avg_temp",
    "min_delta_wall_avg",
)
MAIN_COLUMNS = tuple(
    name
    for name in FULL_TABLE_COLUMNS
    if name not in TANK_COLUMNS or name in _MAIN_TANK_COLUMNS
)

# Measurement columns required to compute history features.
THICKNESS_SERIES_COLUMNS = ("id", "element_id", "created_at", LABEL)

# All string columns, and the subset whose cardinality grows with the data.
STRING_COLUMNS = (
    *DEFECT_STRING_COLUMNS,
    "tag",
    *ELEMENT_STRING_COLUMNS,
    *TANK_STRING_COLUMNS,
    *ACTIVITY_STRING_COLUMNS,
)
FREE_TEXT_COLUMNS = ("tag", "activity_description")
