"""Column names and types of the pair table."""

from collections.abc import Mapping

OBJECT = "a_"
ANALOG = "b_"
PREFIXES = (OBJECT, ANALOG)
SIDES = {"object": OBJECT, "analog": ANALOG}

# Listing attributes, in column order. The order also breaks ties between versions of a listing.
ATTRIBUTE_TYPES = {
    "offer_id": "bigint",
    "price": "double",
    "n_photos": "int",
    "source": "int",
    "house_guid": "string",
    "house_lat": "double",
    "house_lon": "double",
    "floor": "int",
    "rooms": "int",
    "renovation": "string",
    "repair_class_id": "double",
    "quality_class_id": "double",
    "quality": "double",
    "balconies": "double",
    "loggias": "double",
    "area_total": "double",
    "living_area": "double",
    "kitchen_area": "double",
    "built_year_fillna_own": "double",
    "built_year_fillna_sim_low": "double",
    "entrance_count": "double",
    "elevators_count": "double",
    "floors_fillna_own": "double",
    "wall_material_fillna_own": "double",
    "wall_material_fillna_sim_low": "double",
    "ceiling_height_fillna_own": "double",
    "flat_class_mean": "double",
    "is_apartment_mean": "double",
    "region": "string",
    "amenities": "string",
    "infrastructure": "string",
    "commission": "double",
    "deposit": "double",
    "haggle": "boolean",
    "communal_payments": "double",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)

# Types of numeric measures. bigint is deliberately excluded because it is used for IDs.
MEASURE_TYPES = ("int", "double")
NUMERIC_ATTRIBUTES = tuple(
    name for name, dtype in ATTRIBUTE_TYPES.items() if dtype in MEASURE_TYPES
)

TIME_COLUMNS = ("a_actual_dt", "b_valid_from", "b_valid_to")

# The object's price is named a_target in the source data and renamed to a_price on load.
RAW_OBJECT_PRICE = "a_target"
RAW_PAIR_TYPES = {
    **{
        RAW_OBJECT_PRICE if name == "price" else OBJECT + name: dtype
        for name, dtype in ATTRIBUTE_TYPES.items()
    },
    "a_actual_dt": "timestamp_ntz",
    **{ANALOG + name: dtype for name, dtype in ATTRIBUTE_TYPES.items()},
    "b_valid_from": "timestamp_ntz",
    "b_valid_to": "timestamp_ntz",
}
ARRIVAL_TYPES = {**RAW_PAIR_TYPES, "delivered_at": "timestamp_ntz"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
